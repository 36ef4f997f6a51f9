SELECT *, fecha_proceso::VARCHAR AS folder FROM processed

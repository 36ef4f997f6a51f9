SELECT DISTINCT fecha_proceso FROM processed

"""Read, audit, repair and load a landing area of CSV files with different schemas.

The landing area consists of two tables. `files` has `archivo_id`, `recibido_en` and the header
line `cabecera`, which is null for an empty file. `lines` has `archivo_id`, `num_linea` and the raw
line text `texto`. Both grow with the data, and `lines` may be heavily skewed toward a single file.
"""

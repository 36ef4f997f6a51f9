"""Column names of the delivery feed and of the tables built from it.

The names are Spanish because the source extract and its consumers use them.
"""

DATE_KEY = "fecha_proceso"

# Source extract columns. Lines have no primary key, so all columns together identify a line.
LINE_COLUMNS = (
    "pais",
    DATE_KEY,
    "transporte",
    "ruta",
    "tipo_entrega",
    "material",
    "precio",
    "cantidad",
    "unidad",
)
OPTIONAL_TYPES = {"transporte": "bigint", "ruta": "bigint"}
REQUIRED_COLUMNS = tuple(name for name in LINE_COLUMNS if name not in OPTIONAL_TYPES)

CODE_COLUMNS = ("pais", "tipo_entrega", "unidad")
IDENTIFIER_COLUMNS = ("material",)
NUMERIC_TYPES = {DATE_KEY: "int", "precio": "double", "cantidad": "double"}

# Unit codes for a case and for the standard (single) unit that all quantities are converted to.
CASE_UNIT = "CS"
STANDARD_UNIT = "ST"

LOAD_TIME_COLUMN = "etl_timestamp"

# Core columns of a stored line. The standard quantity replaces the source quantity and unit.
CORE_COLUMNS = (*LINE_COLUMNS[:-2], "cantidad_estandar")

# The columns of the processed table, in the order its consumers expect.
PROCESSED_COLUMNS = (
    "pais",
    DATE_KEY,
    "transporte",
    "ruta",
    "material",
    "tipo_entrega",
    "precio",
    "cantidad_origen",
    "unidad_origen",
    "cantidad_estandar",
    "unidad_estandar",
    "cantidad_rutina",
    "cantidad_bonificacion",
    "cantidad_total_estandar",
    "valor_rutina",
    "valor_bonificacion",
    LOAD_TIME_COLUMN,
)

"""Small edge-case tables with nulls, ties, duplicates, hot keys and boundary values.

All values are synthetic, including the deliberately corrupted ones.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us", tz="UTC")
STRING_ARRAY = pa.list_(TEXT)
LINE_FIELDS = {
    "pais": TEXT,
    "fecha_proceso": INT,
    "transporte": LONG,
    "ruta": LONG,
    "tipo_entrega": TEXT,
    "material": TEXT,
    "precio": TEXT,
    "cantidad": TEXT,
    "unidad": TEXT,
}
SCOPE_FIELDS = {"fecha_inicio": TEXT, "fecha_fin": TEXT, "pais": TEXT}
SCHEMAS = {
    "entregas": {**LINE_FIELDS, "observacion": TEXT, "recibido_en": TIME},
    "reenvios": {**LINE_FIELDS, "revision": INT, "recibido_en": TIME},
    "archivos": {
        "archivo_id": LONG,
        "nombre": TEXT,
        "recibido_en": TIME,
        "cabecera": TEXT,
    },
    "lineas_csv": {"archivo_id": LONG, "num_linea": INT, "texto": TEXT},
    "ejecuciones": {
        "ejecucion_id": LONG,
        "solicitado_en": TIME,
        "entorno": TEXT,
        **SCOPE_FIELDS,
    },
    "entornos": {
        "entorno": TEXT,
        **SCOPE_FIELDS,
        "conversion_cs_a_st": INT,
        "entregas_rutina": STRING_ARRAY,
        "entregas_bonificacion": STRING_ARRAY,
        "unidades_validas": STRING_ARRAY,
        "tipos_entrega_validos": STRING_ARRAY,
    },
    "materiales": {
        "material": TEXT,
        "familia": TEXT,
        "unidades_por_caja": INT,
        "sustituido_por": TEXT,
    },
    "rutas": {"ruta": LONG, "vigente_desde": pa.date32(), "centro": TEXT},
}

# Column name -> (typical values, edge-case values).
COLUMN_VALUES = {
    "pais": (
        ["EC", "EC", "GT"],
        [None, "", " ec ", "  ", "GT\n", "EC\xa0", "A/B=%", "007"],
    ),
    "fecha_proceso": (
        [
            20250101,
            20250201,
            20250208,
            20250215,
            20250228,
            20250301,
            20250401,
            20250630,
        ],
        [None, 20250230, 20241231, 20250701, 0, -1, 14022025, 99991231, 20250316],
    ),
    "transporte": ([1] * 20 + list(range(2, 40)), [None, -5, 2**62]),
    "ruta": ([10, 10, 11, 12], [None, 13, -1]),
    "tipo_entrega": (
        ["ZPRE", "ZPRE", "ZVE1", "Z04", "Z05"],
        [None, " zpre", "ZDEV", "ZPRE\t"],
    ),
    "material": (
        list("AAABCDE"),
        [
            None,
            "",
            " ",
            " a ",
            "AR",
            "b\xa0",
            "007",
            "7",
            'x,"y"\\',
            "😀",
            "～",
            "L1",
            "l2",
        ],
    ),
    "precio": (
        ["10", "10.0", "20.5", "0"],
        [
            None,
            "-0.0",
            "-1",
            "NaN",
            "Infinity",
            "-Infinity",
            "12,50",
            " 1e3 ",
            "$3",
            "0.125",
        ],
    ),
    "cantidad": (
        ["1", "2", "2.000", "0.5"],
        [None, "0", "NaN", "Infinity", "4-", "+003", " "],
    ),
    "unidad": (["CS", "ST"], [None, " cs ", "KG", "ST\xa0"]),
    "observacion": ([None], ["", " x ", 'a,"b"\r\nc\\', "\\N", "line\nbreak", "🚚"]),
}
CSV_HEADER = ",".join(LINE_FIELDS)
VALID_CSV_LINE = "EC,20250214,1,10,ZPRE,00123,10.5,2,CS"
CSV_FILES = {
    1: (
        CSV_HEADER,
        [
            VALID_CSV_LINE,
            "",
            "  ",
            VALID_CSV_LINE,
            "EC,20250214",
            VALID_CSV_LINE + ",X,",
            CSV_HEADER,
            ",,,,,,,,",
        ],
    ),
    2: (
        CSV_HEADER,
        [
            VALID_CSV_LINE,
            "",
            "  ",
            VALID_CSV_LINE,
            "EC,20250214",
            VALID_CSV_LINE + ",X,",
            CSV_HEADER,
            ",,,,,,,,",
        ],
    ),
    3: (
        CSV_HEADER,
        [
            "",
            VALID_CSV_LINE,
            "  ",
            VALID_CSV_LINE,
            "EC,20250214",
            VALID_CSV_LINE + ",X,",
            CSV_HEADER,
            ",,,,,,,,",
        ],
    ),
    4: (
        '﻿UNIDAD,"Fecha, proceso",País,Tipo / Entrega,Ｍaterial,Precio ($),Cantidad,%,',
        [
            '" st ",20250301,"","Z04","a, b",0,1',
            'ST,20250301, ,Z04,"say ""hi""",1e2,+3,"",9',
        ],
    ),
    5: (CSV_HEADER + ",PAIS", [VALID_CSV_LINE]),
    6: (CSV_HEADER.replace(",", ";"), [VALID_CSV_LINE.replace(",", ";")]),
    7: (None, ["x", " "]),
    8: (None, ["x", " "]),
    9: (CSV_HEADER, []),
    10: (CSV_HEADER, ["", " "]),
    11: ("", [","]),
    12: (
        "a，b,Año–Lote,c,d,e,f,g,h",
        [
            "2147483647,2147483648,9223372036854775808,2025-02-28,2025-02-30,1, 1,-007",
            "-2147483648,1,1,2024-02-29,2025-02-28,2025-01-01,NaN,+1",
        ],
    ),
    13: (
        CSV_HEADER,
        ["GT,2025-02-14,x,1.5,ZPRE,A,1,1,ST", "GT,20250214,x,1.5,ZPRE,A,1,1,ST"],
    ),
    14: (CSV_HEADER, []),
}


def write(output_dir: Path, empty: bool = False) -> str:
    """Write the edge-case tables (schemas only if `empty`) and return the directory path."""
    return write_tables(output_dir, {} if empty else _build_table_rows())


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> str:
    """Write every table as Parquet with the given rows, if any. Omitted values are null."""
    for name, columns in SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _build_table_rows() -> dict[str, list]:
    rng = random.Random(7)
    march = datetime(2025, 3, 1, tzinfo=UTC)
    june = datetime(2025, 6, 1, tzinfo=UTC)
    timestamps = [
        None,
        march,
        march - timedelta(microseconds=1),
        june,
        june + timedelta(minutes=59),
    ]

    def generate_rows(count: int) -> list[dict]:
        return [
            {
                name: rng.choice(value_pools[rng.random() < 0.12])
                for name, value_pools in COLUMN_VALUES.items()
            }
            | {
                "recibido_en": rng.choice(timestamps),
                "revision": rng.choice([1, 1, 2, 3]),
            }
            for _ in range(count)
        ]

    deliveries = generate_rows(1500)
    deliveries += deliveries[:40] + [
        row | {"recibido_en": june} for row in deliveries[40:80]
    ]
    # A chain of transports that each serve two routes, disconnected from the hot route keys.
    deliveries += [
        {name: value_pools[0][0] for name, value_pools in COLUMN_VALUES.items()}
        | {"transporte": 100 + i, "ruta": 500 - i - offset, "material": f"C{i}"}
        for i in range(12)
        for offset in (0, 1)
    ]
    resends = [
        row for row in generate_rows(120) if row["fecha_proceso"] != 20250208
    ] + deliveries[:10]
    substitution_chain = [(f"C{i}", "SNACK", 6, f"C{i + 1}") for i in range(11)]
    return {
        "entregas": deliveries,
        "reenvios": resends,
        "archivos": [
            (file_id, "same.csv", june if file_id == 1 else march, header)
            for file_id, (header, _) in CSV_FILES.items()
        ],
        "lineas_csv": [(99, 2, VALID_CSV_LINE)]
        + [
            (file_id, 2 + i * file_id * 100_000, line)
            for file_id, (_, lines) in CSV_FILES.items()
            for i, line in enumerate(lines)
        ],
        "ejecuciones": [
            (1, march, None, None, None, None),
            (2, june, "", "2025-02-01", "2025-02-28", "EC"),
            (3, june, "wide", "2025-02-08", "2025-02-08", "GT"),
            (4, june, "Wide", "2025-04-01", "", "ec"),
            (5, june, "reversed", "2024-01-01", "2025-01-01", ""),
            (6, june, "reversed", "2025-6-30", None, None),
            (7, june, None, "2025-03-02", "2025-03-01", None),
            (8, june, None, None, "2025-06-30\n", None),
            (
                9,
                march - timedelta(days=1),
                "one/country",
                "0001-01-01",
                "9999-12-31",
                None,
            ),
            (10, june, "blank date", None, "2025-02-30", None),
        ],
        "entornos": [
            (
                "wide",
                "2024-12-01",
                None,
                "",
                24,
                None,
                ["Z04", "ZPRE", "Z04"],
                ["CS", "KG"],
            ),
            ("one/country", None, None, "GT", 0, [], None, None, ["ZDEV", "Z05", None]),
            ("closed", None, None, None, None, None, None, None, []),
            ("reversed", None, "2024-12-31"),
            ("blank date", ""),
        ],
        "materiales": [
            ("A", "DRINK", 12, "B"),
            ("B", None, 0, "unlisted"),
            ("C", "DRINK", None, "C"),
            ("D", "SNACK", -3, None),
            ("E", "SNACK", 20, "L1"),
            ("L1", None, 24, "L2"),
            ("L2", None, 24, "L1"),
            ("7", "SAUCE", 6, "B"),
            ("07", "SAUCE", 6, None),
            *substitution_chain,
        ],
        "rutas": [
            (10, date(2020, 1, 1), "OLD"),
            (10, date(2024, 1, 1), "NORTH"),
            (10, date(2025, 2, 8), None),
            (10, date(2025, 6, 30), "SOUTH"),
            (11, date(2025, 3, 1), "SOUTH"),
            (12, date(2026, 1, 1), "LATER"),
        ],
    }

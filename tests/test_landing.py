"""Test landing area jobs against Python's CSV reader, and repairs against injected corruption."""

import csv
import random
import re
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests import golden
from tests.support import (
    query_duckdb,
    assert_same_rows,
    create_df,
    rows_of,
    utc_datetime,
)
from waybill import Settings
from waybill.functions.headers import standard_name
from waybill.landing import queries, redeliveries
from waybill.landing.records import load_landing
from waybill.landing.repair import repair_lines
from waybill.schema import (
    CODE_COLUMNS,
    LINE_COLUMNS,
    PROCESSED_COLUMNS,
    REQUIRED_COLUMNS,
)
from waybill.sources.landing_area import read_landing_area


def parse_csv_fields(text):
    return None if text is None else next(csv.reader([text])) or [""]


def number(text, parser):
    try:
        return parser(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture
def area(tables_dir):
    """Map file IDs to (header, {line number: fields}); missing headers and blank lines are None."""
    lines = defaultdict(dict)
    for file_id, line_no, text in rows_of(query_duckdb(tables_dir, "FROM lineas_csv")):
        lines[file_id][line_no] = parse_csv_fields(text) if text.strip(" ") else None
    headers = rows_of(
        query_duckdb(tables_dir, "SELECT archivo_id, cabecera FROM archivos")
    )
    return {
        file_id: (parse_csv_fields(text), lines[file_id]) for file_id, text in headers
    }


def reference_scan(parsed_files):
    for file_id, (header, lines) in parsed_files.items():
        for line_no, fields in lines.items():
            if header and fields:
                padded = (fields + [""] * len(header))[: len(header)]
                yield file_id, line_no, len(fields), [value or None for value in padded]


def number_data_lines(contents):
    """Return (file, line number, text) for every line after each file's header."""
    return [
        (f, line_no, text)
        for f, texts in contents.items()
        for line_no, text in enumerate(texts[1:], 2)
    ]


def get_header_error(header):
    if header is None:
        return "no_header"
    names = [name for name in map(standard_name, header) if name]
    if len(set(names)) < len(names):
        return "duplicate_names"
    return "missing_columns" if set(REQUIRED_COLUMNS) - set(names) else None


def test_csv_scan(spark, tables_dir, area):
    assert_same_rows(rows_of(queries.csv_scan(spark, tables_dir)), reference_scan(area))


def test_header_standardization(spark, tables_dir, area):
    expected = []
    for file_id, (header, _) in area.items():
        names = [standard_name(raw_name) for raw_name in header or []]
        for position, name in enumerate(names, start=1):
            problem = (
                "empty" if not name else "duplicate" if names.count(name) > 1 else None
            )
            expected.append((file_id, position, header[position - 1], name, problem))
    assert_same_rows(rows_of(queries.standardize_headers(spark, tables_dir)), expected)


def test_type_inference(spark, tables_dir, area):
    def make_integer_check(bits):
        return (
            lambda text: re.fullmatch(r"[+-]?\d+", text)
            and -(2**bits) <= int(text) < 2**bits
        )

    type_checks = {
        "int": make_integer_check(31),
        "bigint": make_integer_check(63),
        "double": lambda text: number(text, float) is not None,
        "date": lambda text: len(text) == 10 and number(text, date.fromisoformat),
    }
    columns = {
        (f, idx): []
        for f, (header, _) in area.items()
        for idx in range(len(header or []))
    }
    for file_id, _, _, fields in reference_scan(area):
        for idx, value in enumerate(fields):
            columns[file_id, idx] += [value] if value else []
    expected = []
    for (file_id, idx), values in columns.items():
        matching_types = [
            name
            for name, check in type_checks.items()
            if values and all(map(check, values))
        ]
        expected.append((file_id, idx + 1, len(values), [*matching_types, "string"][0]))
    assert_same_rows(rows_of(queries.csv_type_inference(spark, tables_dir)), expected)


def test_file_audit(spark, tables_dir, area):
    expected = []
    for file_id, (header, lines) in area.items():
        non_blank = [fields for fields in lines.values() if fields]
        status = get_header_error(header) or ("ok" if non_blank else "no_data")
        missing = sorted(set(REQUIRED_COLUMNS) - set(map(standard_name, header or [])))
        field_count_diffs = [
            len(fields) - len(header) for fields in non_blank if header
        ]
        num_short = sum(n < 0 for n in field_count_diffs)
        num_long = sum(n > 0 for n in field_count_diffs)
        expected.append(
            (
                file_id,
                status,
                missing,
                len(lines),
                len(lines) - len(non_blank),
                num_short,
                num_long,
            )
        )
    assert_same_rows(rows_of(queries.csv_file_audit(spark, tables_dir)), expected)


def test_mixed_layouts_resolve_columns_by_name(spark, tables_dir, area):
    expected = []
    for file_id, line_no, _, fields in reference_scan(area):
        row = dict(zip(map(standard_name, area[file_id][0]), fields))
        if get_header_error(area[file_id][0]) or any(
            row[name] is None for name in REQUIRED_COLUMNS
        ):
            continue
        country, delivery_type, unit = (
            row[name].strip(" ").upper() for name in CODE_COLUMNS
        )
        date_key, transport, route = (
            number(row.get(name), int) for name in LINE_COLUMNS[1:4]
        )
        price = number(row["precio"], float)
        quantity = number(row["cantidad"], float)
        if None in (date_key, price, quantity) or quantity <= 0 or price < 0:
            continue
        if (
            20250101 <= date_key <= 20250630
            and unit in ("CS", "ST")
            and delivery_type in Settings().valid_types
        ):
            units = quantity * (20 if unit == "CS" else 1)
            material = row["material"].strip(" ")
            values = (
                country,
                date_key,
                transport,
                route,
                delivery_type,
                material,
                price,
                units,
            )
            expected.append((file_id, line_no, *values))
    assert expected
    assert_same_rows(rows_of(queries.mixed_layout_load(spark, tables_dir)), expected)


def test_landing_files_keep_line_numbers_across_splits_and_load(
    spark, settings, configured, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    reversed_columns = [
        ",".join(text.split(",")[::-1]) for text in golden.INPUT_CSV.splitlines()
    ]
    contents = {
        "a": golden.INPUT_CSV.splitlines(),
        "b": reversed_columns,
        "c": ["x;y", "", "1"],
    }
    for name, texts in contents.items():
        (landing_dir / name).write_text("\r\n".join(texts), encoding="utf-8")
    with configured({"spark.sql.files.maxPartitionBytes": 100}):
        files_df, lines_df = read_landing_area(spark, str(landing_dir))
    assert_same_rows(
        rows_of(
            files_df.join(lines_df, "archivo_id"),
            "nombre",
            "cabecera",
            "num_linea",
            "texto",
        ),
        [
            (name, contents[name][0], line_no, text)
            for name, line_no, text in number_data_lines(contents)
        ],
    )

    result = load_landing(files_df, lines_df, settings, str(tmp_path / "skipped"))
    assert_same_rows(
        rows_of(result.processed.read(), *PROCESSED_COLUMNS[:-1]),
        golden.EXPECTED_PROCESSED_ROWS * 2,
    )
    skipped_df = spark.read.parquet(str(tmp_path / "skipped"))
    assert rows_of(skipped_df, "problem") == [("missing_columns",)]


def repaired(spark, contents):
    headers = [(file_id, texts[0]) for file_id, texts in contents.items()]
    return repair_lines(
        create_df(spark, headers, "archivo_id long, cabecera string"),
        create_df(
            spark,
            number_data_lines(contents),
            "archivo_id long, num_linea int, texto string",
        ),
    )


def test_repair_recovers_corrupted_records(spark):
    """Corrupt valid synthetic deliveries in every supported way and check they are recovered."""
    rng, contents, expected = random.Random(5), {}, []
    repairs_by_corruption = {
        "none": [],
        "price": ["decimal_comma"],
        "both": ["decimal_comma"],
        "split": ["rejoined"],
        "header": [],
        "date": ["iso_date"],
        "surplus": [],
    }
    for file_id in range(12):
        column_order = rng.sample(range(9), 9) if file_id > 1 else list(range(9))
        delimiter = ",,;\t"[file_id % 4]
        texts = contents[file_id] = [
            delimiter.join(LINE_COLUMNS[idx] for idx in column_order)
        ]
        for row_no in range(40):
            price = rng.randrange(1, 99_999) / 100
            quantity = rng.choice([3, 12, 1.5])
            values = (
                "EC",
                20250301,
                row_no,
                7,
                "ZPRE",
                f"M{row_no}",
                price,
                float(quantity),
                "CS",
            )
            fields = [*map(str, values[:6]), f"{price:.2f}", str(quantity), "CS"]
            corruption = rng.choice(list(repairs_by_corruption))
            for idx in {"price": [6], "both": [6, 7]}.get(corruption, []):
                fields[idx] = fields[idx].replace(".", ",")
            fields[1] = "2025-03-01" if corruption == "date" else fields[1]
            text = delimiter.join(fields[idx] for idx in column_order)
            texts += [texts[0], "  "] if corruption == "header" else []

            expected_repairs = ["separator"] * (
                delimiter != ","
            ) + repairs_by_corruption[corruption]
            expected.append((file_id, len(texts) + 1, *values, expected_repairs, None))
            if corruption == "split":
                split_pos = rng.randrange(
                    text.index(delimiter) + 1, text.rindex(delimiter)
                )
                texts += [text[:split_pos], text[split_pos:]]
            else:
                texts.append(text + f"{delimiter}X" * (corruption == "surplus"))
    assert_same_rows(rows_of(repaired(spark, contents)), expected)


def test_repair_does_not_create_spurious_records(spark):
    header = "Pais,FechaProceso,TipoEntrega,Material,Precio,Cantidad,Unidad"
    texts = [
        "EC,20250301,ZPRE,A,48,1,CS,X",
        'EC,20250301,ZPRE,"two',
        'lines","1,5",2,ST',
        "EC;20250301;ZPRE;B;3,25;2;ST",
        "EC,20250301,ZPRE",
        "EC,20250301,ZPRE,C,1.00",
        "GT,20250301,ZPRE,D,n/d,1,ST",
    ]
    repaired_df = repaired(spark, {1: [header, *texts]})
    assert_same_rows(
        rows_of(
            repaired_df, "num_linea", "material", "precio", "repairs", "reject_reason"
        ),
        [
            (2, "A", 48.0, ["header_name"], None),
            (3, "two\nlines", 1.5, ["rejoined", "decimal_comma", "header_name"], None),
            (5, "B", 3.25, ["separator", "decimal_comma", "header_name"], None),
            (6, None, None, ["header_name"], "missing_material"),
            (7, "C", 1.0, ["header_name"], "missing_unidad"),
            (8, "D", None, ["header_name"], "bad_precio"),
        ],
    )


def test_layout_history(spark, tables_dir):
    files_by_layout = defaultdict(list)
    for text, received_at in rows_of(
        query_duckdb(tables_dir, "SELECT cabecera, recibido_en FROM archivos")
    ):
        files_by_layout[
            text and tuple(map(standard_name, parse_csv_fields(text)))
        ].append((text, received_at))
    expected = []
    for files in files_by_layout.values():
        texts, times = zip(*files)
        header = parse_csv_fields(texts[0])
        layout = header and [*map(standard_name, header)], get_header_error(header)
        expected.append(
            (*layout, len(files), len(set(texts) - {None}), min(times), max(times))
        )
    assert_same_rows(rows_of(queries.csv_layout_history(spark, tables_dir)), expected)


def test_repaired_load_is_superset_of_strict_load_except_redeliveries(
    spark, tables_dir
):
    strict_df = queries.mixed_layout_load(spark, tables_dir)
    repaired_df = queries.repaired_landing_load(spark, tables_dir)
    redelivered_df = queries.redelivered_files(spark, tables_dir)
    assert repaired_df.join(redelivered_df, "archivo_id").isEmpty()
    originals_df = strict_df.join(redelivered_df, "archivo_id", "left_anti")
    assert originals_df.exceptAll(repaired_df.select(*strict_df.columns)).isEmpty()
    recovered_df = repaired_df.join(strict_df, ["archivo_id", "num_linea"], "left_anti")
    assert not recovered_df.isEmpty()


def test_fingerprint_collisions_are_resolved_by_comparing_lines(spark, monkeypatch):
    monkeypatch.setattr(redeliveries, "_fingerprint", lambda *_columns: F.max(lit(0)))
    contents = {1: "ab", 2: "ba", 3: "aB", 4: "ba", 5: "ab", 6: "ba", 7: "bb"}
    files = [(file_id, utc_datetime(2025, 3, 1), None) for file_id in contents]
    lines = [
        (file_id, idx * file_id, text)
        for file_id, texts in contents.items()
        for idx, text in enumerate(texts)
    ]
    files = create_df(
        spark, files, "archivo_id bigint, recibido_en timestamp, cabecera string"
    )
    lines = create_df(spark, lines, "archivo_id bigint, num_linea int, texto string")
    assert (
        rows_of(redeliveries.find_redeliveries(files.filter("archivo_id <= 3"), lines))
        == []
    )
    redelivered_df = redeliveries.find_redeliveries(files, lines)
    assert rows_of(redelivered_df) == [(4, 2, 2, 3), (5, 1, 2, 2), (6, 2, 2, 3)]

from tests.support import assert_same_rows, create_df, line, rows_of
from waybill.quality.salvage import find_recoverable_lines, suggest_materials
from waybill.schema import LINE_COLUMNS

VALID_ROW = ("EC", 20250204, 1, 10, "ZPRE", "A1", 12.5, 2.0, "CS")


def test_fixes_recover_original_values(spark):
    # Each case deliberately corrupts a valid row and lists the expected fixes.
    fixable_cases = [
        ({"precio": "12,50"}, ["decimal_comma"]),
        ({"cantidad": "2,0"}, ["decimal_comma"]),
        ({"precio": "$12,5"}, ["currency_sign", "decimal_comma"]),
        ({"unidad": "c s", "tipo_entrega": "ZPRE\t"}, ["white_space"]),
        ({"fecha_proceso": 250204, "unidad": " cs "}, ["date_order"]),
        ({"fecha_proceso": 4022025, "unidad": "CS\xa0"}, ["white_space", "date_order"]),
    ]
    excluded_cases = [
        {},
        {"precio": "1,250"},
        {"precio": "-1,5"},
        {"precio": "12,5", "unidad": "KG"},
    ]
    excluded_cases += [
        {"fecha_proceso": key}
        for key in (None, 0, 241231, 20250230, 20250701, 2**31 - 1)
    ]
    base_row = dict(zip(LINE_COLUMNS, VALID_ROW), precio="12.5", cantidad="2")
    raw_df = create_df(
        spark,
        [
            base_row | overrides
            for overrides in [*excluded_cases, *(case for case, _ in fixable_cases)]
        ],
    )
    assert_same_rows(
        rows_of(find_recoverable_lines(raw_df)),
        [(*VALID_ROW, fixes) for _, fixes in fixable_cases],
    )


def test_suggests_only_unambiguous_material_codes(spark):
    catalog_df = create_df(
        spark, [("QA1",), ("0042",), ("77",), ("077",), ("QA1X",)], "material string"
    )
    input_codes = [
        "QA1",
        "qa1",
        "qa1",
        "QA1\xa0",
        "QA1R",
        "qa1x",
        "42",
        "0077",
        "QA2",
        "",
    ]
    lines_df = create_df(spark, [line(material=code) for code in input_codes])
    assert_same_rows(
        rows_of(suggest_materials(lines_df, catalog_df)),
        [
            ("qa1", 2, "QA1", "spelling"),
            ("QA1\xa0", 1, "QA1", "spelling"),
            ("QA1R", 1, "QA1", "suffix"),
            ("qa1x", 1, "QA1X", "spelling"),
            ("42", 1, "0042", "spelling"),
            ("0077", 1, None, None),
            ("QA2", 1, None, None),
            ("", 1, None, None),
        ],
    )

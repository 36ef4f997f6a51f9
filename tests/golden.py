"""A golden CSV extract with one row per pass/fail case, and the expected output of a default load.

All rows are synthetic. The `Transporte` column holds the case number.
"""

import math

INPUT_CSV = """\
País,Fecha Proceso,Transporte,Ruta,Tipo-Entrega,Material,Precio ($),Cantidad,UNIDAD
EC,20250101,1,10,ZPRE,A1,90.0,2,CS
" gt ",20250630,2,10," zve1"," a2 ",50.5,3,"st "
EC,20250214,3,11,Z04,A3,0,1.5,CS
GT,20250214,4,11,Z05,A4,7.25,4,ST
GT,20250214,4,11,Z05,A4,7.25,4,ST
EC,20250230,6,12,ZPRE,A6,1.0,1,ST
EC,20250301,7,,ZPRE,"  ",1.0,1,ST
EC,20250301,8,12,ZPRE,A8,1.0,NaN,ST
,20250301,9,12,ZPRE,A9,1.0,1,ST
EC,,10,12,ZPRE,A10,1.0,1,ST
EC,20250301,11,12,,A11,1.0,1,ST
EC,20250301,12,12,ZPRE,,1.0,1,ST
EC,20250301,13,12,ZPRE,A13,1.0,1,
EC,20250301,14,12,ZPRE,A14,1.0,0,ST
EC,20250301,15,12,ZPRE,A15,1.0,abc,ST
EC,20250301,16,12,ZPRE,A16,-0.01,1,ST
EC,20250301,17,12,ZPRE,A17,,1,ST
EC,20250301,18,12,ZPRE,A18,1.0,1,KG
EC,20250301,19,12,OTRO,A19,1.0,1,ST
EC,20241231,20,12,ZPRE,A20,1.0,1,ST
EC,20250701,21,12,ZPRE,A21,1.0,1,ST
"""

NAN = math.nan
EXPECTED_PROCESSED_ROWS = [
    (
        "EC",
        20250101,
        1,
        10,
        "A1",
        "ZPRE",
        90.0,
        2.0,
        "CS",
        40.0,
        "ST",
        40.0,
        0.0,
        40.0,
        90.0,
        0.0,
    ),
    (
        "GT",
        20250630,
        2,
        10,
        "a2",
        "ZVE1",
        50.5,
        3.0,
        "ST",
        3.0,
        "ST",
        3.0,
        0.0,
        3.0,
        50.5,
        0.0,
    ),
    (
        "EC",
        20250214,
        3,
        11,
        "A3",
        "Z04",
        0.0,
        1.5,
        "CS",
        30.0,
        "ST",
        0.0,
        30.0,
        30.0,
        0.0,
        0.0,
    ),
    (
        "GT",
        20250214,
        4,
        11,
        "A4",
        "Z05",
        7.25,
        4.0,
        "ST",
        4.0,
        "ST",
        0.0,
        4.0,
        4.0,
        0.0,
        7.25,
    ),
    (
        "GT",
        20250214,
        4,
        11,
        "A4",
        "Z05",
        7.25,
        4.0,
        "ST",
        4.0,
        "ST",
        0.0,
        4.0,
        4.0,
        0.0,
        7.25,
    ),
    (
        "EC",
        20250230,
        6,
        12,
        "A6",
        "ZPRE",
        1.0,
        1.0,
        "ST",
        1.0,
        "ST",
        1.0,
        0.0,
        1.0,
        1.0,
        0.0,
    ),
    (
        "EC",
        20250301,
        7,
        None,
        "",
        "ZPRE",
        1.0,
        1.0,
        "ST",
        1.0,
        "ST",
        1.0,
        0.0,
        1.0,
        1.0,
        0.0,
    ),
    (
        "EC",
        20250301,
        8,
        12,
        "A8",
        "ZPRE",
        1.0,
        NAN,
        "ST",
        NAN,
        "ST",
        NAN,
        0.0,
        NAN,
        1.0,
        0.0,
    ),
]
EXPECTED_STAGE_ROW_COUNTS = [21, 21, 16, 12, 10, 8, 8, 8]

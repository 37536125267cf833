"""Column names, types and code-dictionary assignments of the declaration data."""

from __future__ import annotations

from pyspark.sql import types as T

# Text columns of one declaration line, in file order (after the file name and time).
LINE_COLUMNS = [
    "NUMENCRIPTADO", "TPO_DOCTO", "ADU", "DD", "FECACEP", "FEC_ALMAC",
    "NUM_UNICO_IMPORTADOR", "CODCOMUN", "ARANC_NAC",
    "DNOMBRE", "DMARCA", "DVARIEDAD", "DOTRO1", "DOTRO2", "ATR_5", "ATR_6",
    "CIF_ITEM", "CANT_MERC", "FOB", "FLETE", "SEGURO", "CIF", "PRE_UNIT", "ADVAL_ALA",
    "PA_ORIG", "PA_ADQ", "PTO_EMB", "PTO_DESEM", "VIA_TRAN", "TPO_CARGA", "TOT_BULTOS",
    "TPO_BUL1", "TPO_BUL2", "MONEDA", "FORM_PAGO", "CL_COMPRA", "CODORDIV", "BCO_COM",
    "REG_IMP", "MEDIDA", "CODVISBUEN", "PAGO_GRAV", "DESOBS1",
]

# Amounts delivered as text with a decimal comma; parsed to double.
AMOUNT_COLUMNS = ["CIF_ITEM", "CANT_MERC", "FOB", "FLETE", "SEGURO", "CIF", "PRE_UNIT", "ADVAL_ALA"]

# The seven free-text fields that together describe the product.
PRODUCT_COLUMNS = ["DNOMBRE", "DMARCA", "DVARIEDAD", "DOTRO1", "DOTRO2", "ATR_5", "ATR_6"]

# Package slots of a line, and all fields of a delivered line in file order.
PACKAGE_SLOTS = range(1, 9)
LAYOUT = [
    "NUMENCRIPTADO", "TPO_DOCTO", "ADU", "FORM", "DD", "FECACEP", "FEC_ALMAC", "FECTRA", "FECRETIRO", "NUM_UNICO_IMPORTADOR",
    "CODCOMUN", "CODPAISCON", "PA_ORIG", "PA_ADQ", "VIA_TRAN", "PTO_EMB", "PTO_DESEM", "TPO_CARGA", "REG_IMP", "BCO_COM",
    "CODORDIV", "FORM_PAGO", "MONEDA", "CL_COMPRA", "TOT_BULTOS",
    *[f"{c}_BUL{i}" for i in PACKAGE_SLOTS for c in ("TPO", "CANT")],
    "ID_BULTOS", "NUMACU", "ADU_DI", "NUM_DI", "FEC_DI", "TASA", "NCUOTAS", "PAGO_GRAV", "CODVISBUEN", "FOB", "FLETE", "SEGURO", "CIF",
    "ARANC_NAC", "ARANC_ALA", *PRODUCT_COLUMNS, "MEDIDA", "CANT_MERC", "PRE_UNIT", "CIF_ITEM", "ADVAL_ALA", "ADVAL", "VALAD",
    "VAL1", "VAL2", "VAL3", "VAL4", *[f"{c}OBS{i}" for i in range(1, 5) for c in ("COD", "DES")],
    "MON_178", "MON_191", "MON_699",
]

# Cell values read as missing, besides empty text.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "#NA"]

# Coded column -> dictionary that decodes it.
DECODE_DICTIONARIES = {
    "PA_ORIG": "PAIS",
    "PA_ADQ": "PAIS",
    "VIA_TRAN": "TRANSPORTE",
    "TPO_CARGA": "CARGA",
    "CODCOMUN": "COMUNA",
    "ADU": "ADUANA",
    "PTO_EMB": "PUERTOS",
    "PTO_DESEM": "PUERTOS",
    "TPO_DOCTO": "OPERACION",
    "TPO_BUL1": "BULTO",
    "TPO_BUL2": "BULTO",
    "MONEDA": "MONEDAS",
    "FORM_PAGO": "FORMAS_PAGOS",
    "REG_IMP": "REGIMEN_IMPORTACION",
    "MEDIDA": "UNIDAD_MEDIDA",
    "BCO_COM": "BANCOS_COMERCIALES",
    "CL_COMPRA": "CLAUSULA_COMPRA_VENTA",
    "CODORDIV": "ORIGEN_DIVISAS",
    "CODVISBUEN": "VISTOS_BUENOS",
    "PAGO_GRAV": "FORMAS_PAGO_GRAVAMEN",
}

# Strict decoding also covers these package columns when a table carries them.
STRICT_EXTRA_DICTIONARIES = {"ID_BULTOS": "BULTO", **{f"TPO_BUL{i}": "BULTO" for i in range(3, 9)}}

# Default label of a tariff heading without an industry.
UNKNOWN_INDUSTRY = "Industria Desconocida"

# Columns a complete declaration extract is expected to carry (quality profile).
EXPECTED_PROFILE_COLUMNS = [
    "NUMENCRIPTADO", "TPO_DOCTO", "ADU", "FORM", "DD", "FECACEP", "FEC_ALMAC",
    "NUM_UNICO_IMPORTADOR", "CODCOMUN", "ARANC_NAC", "CIF_ITEM", "CANT_MERC",
]

RAW_LINES_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType(), False),
     T.StructField("src_mtime", T.TimestampType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in LINE_COLUMNS]
)

LINE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LINE_COLUMNS])


def declaration_columns() -> list[str]:
    """Column order of the normalised declarations table."""
    return ["src_file", "src_mtime", "file_year"] + LINE_COLUMNS + ["fecha", "ano"]


DECLARATIONS_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType(), True),
     T.StructField("src_mtime", T.TimestampType(), True),
     T.StructField("file_year", T.IntegerType(), True)]
    + [T.StructField(c, T.DoubleType() if c in AMOUNT_COLUMNS else T.StringType(), True)
       for c in LINE_COLUMNS]
    + [T.StructField("fecha", T.DateType(), True),
       T.StructField("ano", T.IntegerType(), True)]
)

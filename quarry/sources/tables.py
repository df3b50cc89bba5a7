"""Explicit schemas and readers for the raw input tables.

Reading with a declared schema keeps types stable whatever the files hold
and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LISTINGS = _schema(
    ("listing_id", _L), ("manager_id", _S), ("building_id", _S), ("bathrooms", _D),
    ("bedrooms", _I), ("price", _D), ("created", _S), ("description", _S),
    ("display_address", _S), ("street_address", _S), ("latitude", _D), ("longitude", _D),
    ("features", T.ArrayType(_S)), ("photos", T.ArrayType(_S)), ("interest_level", _S),
)

GEO_LOOKUP = _schema(
    ("address", _S), ("lat", _D), ("long", _D), ("accuracy", _S),
    ("formatted_address", _S), ("address_type", _S), ("status", _S),
)

TAG_SYNONYMS = _schema(("feature", _S), ("total", _I), ("updated_name", _S))

APPLICATIONS = _schema(
    ("sk_id_curr", _L), ("target", _I), ("name_contract_type", _S), ("code_gender", _S),
    ("flag_own_car", _S), ("cnt_children", _I), ("amt_income_total", _D), ("amt_credit", _D),
    ("amt_annuity", _D), ("amt_goods_price", _D), ("days_birth", _I), ("days_employed", _I),
    ("occupation_type", _S), ("organization_type", _S), ("ext_source_1", _D),
    ("ext_source_2", _D), ("ext_source_3", _D),
)

PREV_APPLICATIONS = _schema(
    ("sk_id_prev", _L), ("sk_id_curr", _L), ("name_contract_type", _S),
    ("flag_last_appl_per_contract", _S), ("name_cash_loan_purpose", _S),
    ("name_contract_status", _S), ("code_reject_reason", _S), ("amt_application", _D),
    ("amt_credit", _D), ("days_decision", _I),
)

BUREAU = _schema(
    ("sk_id_bureau", _L), ("sk_id_curr", _L), ("credit_active", _S), ("credit_currency", _S),
    ("credit_type", _S), ("days_credit", _I), ("amt_credit_sum", _D), ("amt_credit_sum_debt", _D),
)

QUESTIONS = _schema(("qid", _S), ("question_text", _S), ("target", _I))

REWRITE_RULES = _schema(("ord", _I), ("stage", _S), ("pattern", _S), ("replacement", _S))

LEMMAS = _schema(("form", _S), ("lemma", _S))

VECTOR_LINES = _schema(("source", _S), ("line_no", _L), ("line", _S))

CLAIM_FACTORS = [f"cat{i}" for i in range(1, 117)]
CLAIM_NUMERICS = [f"cont{i}" for i in range(1, 15)]
CLAIMS = _schema(("id", _L), *[(c, _S) for c in CLAIM_FACTORS],
                 *[(c, _D) for c in CLAIM_NUMERICS], ("loss", _D))

SCHEMAS = {
    "listings": LISTINGS, "geo_lookup": GEO_LOOKUP, "tag_synonyms": TAG_SYNONYMS,
    "applications": APPLICATIONS, "prev_applications": PREV_APPLICATIONS, "bureau": BUREAU,
    "questions": QUESTIONS, "rewrite_rules": REWRITE_RULES, "lemmas": LEMMAS,
    "vector_lines": VECTOR_LINES, "claims": CLAIMS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")

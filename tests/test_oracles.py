"""Each query with reference SQL beside it must return the same rows as DuckDB at sf0.01.

A module constant ``NAME_SQL`` states what the function ``name`` in the same
module returns; both run over the same Parquet tables.
"""

import pytest

from oracle import assert_same
from quarry.plans import buildings, claims, credit, key_encoding, listings, market, questions, word_marks
from quarry.streaming import market as market_stream

MODULES = [listings, credit, questions, claims, market, market_stream, key_encoding, word_marks, buildings]
PAIRS = [
    (m.__name__.removeprefix("quarry."), name[: -len("_SQL")].lower())
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]
BY_NAME = {m.__name__.removeprefix("quarry."): m for m in MODULES}


@pytest.mark.parametrize("module,query", PAIRS, ids=[f"{m}.{q}" for m, q in PAIRS])
def test_matches_reference_sql(spark, sf001, module, query):
    mod = BY_NAME[module]
    df = getattr(mod, query)(spark, sf001)
    assert_same(df, sf001, getattr(mod, query.upper() + "_SQL"))

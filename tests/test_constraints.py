from decimal import Decimal

import pytest

from stockyard import jobs
from stockyard.operators.constraints import TableSpec, repeated_keys, validate, violations
from stockyard.operators.constraints_sql import STAR_VIOLATIONS_SQL
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_star_violations_match_sql(spark, request, where):
    root = request.getfixturevalue("odd" if where == "odd" else "sf001")
    assert_same_rows(jobs.constraint_violations(spark, root), root, STAR_VIOLATIONS_SQL)


def test_each_kind_of_violation(spark):
    dim = spark.createDataFrame([(1,), (2,)], "k bigint")
    df = spark.createDataFrame([(1, 1, "ok", Decimal("1.00")), (1, 2, "ok", Decimal("1.00")),
                                (2, None, "ok", Decimal("1.00")), (3, 1, "x" * 11, Decimal("1.00")),
                                (4, 1, "ok", Decimal("12345.00")), (5, 9, "ok", Decimal("1.00")),
                                (6, 2, "ok", Decimal("1.00"))],
                               "id bigint, ref bigint, name string, amount decimal(18,2)")
    spec = TableSpec(key=("id",), required=("ref",), max_length={"name": 10}, decimals={"amount": (5, 2)},
                     references={"ref": (dim, "k")})
    got = sorted((r.id, r.ref, r.violation) for r in violations(df, spec).collect())
    assert got == [(1, 1, "duplicate_key"), (1, 2, "duplicate_key"), (2, None, "null_ref"), (3, 1, "too_long_name"),
                   (4, 1, "does_not_fit_amount"), (5, 9, "orphan_ref")]
    valid, rejects = validate(df, spec)
    assert [r.id for r in valid.collect()] == [6] and rejects.count() == 6


def test_repeated_keys_in_any_block(spark):
    keys = [0, 1, 1, -5, -5, 32_767, 32_768, 32_768, 32_769, 9_000_000_001, 9_000_000_001, 7, None, None]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    assert sorted(r.k for r in repeated_keys(df, ("k",)).collect()) == [-5, 1, 32_768, 9_000_000_001]

import pytest

from stockyard.sources import jdbc


def test_source_needs_exactly_one_of_table_or_query(spark):
    with pytest.raises(ValueError):
        jdbc.jdbc_source(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        jdbc.jdbc_source(spark, "jdbc:none")


def test_publish_writes_dimensions_before_facts(spark, monkeypatch):
    written = []
    monkeypatch.setattr(jdbc, "jdbc_sink", lambda df, url, table, **kw: written.append(table))
    frames = {name: spark.range(1) for name in ("daily_stock", "company_dim", "valuation_facts", "date_dim",
                                                "financial_facts")}
    published = jdbc.publish_star(frames, "jdbc:none", prefix="mart.")
    assert published == ["date_dim", "company_dim", "daily_stock", "financial_facts", "valuation_facts"]
    assert written == ["mart." + n for n in published]

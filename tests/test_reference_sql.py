"""Jobs compared with their DuckDB statements over the sf0.01 tables and the odd-row tables."""

import datetime
import decimal
import glob
import math
import os

import duckdb
import pytest

from tessera.plans import corpus, market, reference_sql, registry, retrieval

JOBS = {
    "dump_page_filter": corpus.dump_page_filter,
    "dump_ingest": corpus.dump_ingest,
    "latest_revision_per_page": corpus.latest_revision_per_page,
    "article_stats": corpus.articles_stats_per_snapshot,
    "articles_latest_refresh": corpus.articles_latest_refresh,
    "merge_outcome_counts": corpus.merge_outcome_counts,
    "change_samples": corpus.change_samples,
    "apply_change_feed": corpus.apply_change_feed,
    "markup_strip": corpus.markup_strip,
    "cleaned_change_rows": corpus.cleaned_change_rows,
    "cleaning_stats": corpus.cleaning_stats_report,
    "top_markup_removed": corpus.top_markup_removed_report,
    "daily_bars_all_symbols": market.daily_bars_all_symbols,
    "symbol_overview": market.symbol_overview,
    "vector_top_k": retrieval.vector_top_k,
    "dividend_history": market.dividend_history,
    "analyst_recommendations": market.analyst_recommendations,
    "stock_info": market.stock_info,
    "financial_statement": market.financial_statement,
    "company_officers_page": registry.company_officers_page,
    "filing_history_page": registry.filing_history_page,
    "rating_price_moves": market.rating_price_moves,
    "total_return_history": market.total_return_history,
    "return_correlations": market.return_correlations,
    "fundamentals_screen": market.fundamentals_screen,
    "article_version_history": corpus.article_version_history,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM '{f}'")
    return folder, con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    want = _rows(con.execute(reference_sql.ALL[name]).fetchall())
    got = _rows(JOBS[name](spark, folder).collect())
    assert got == want


def test_stream_equals_batch(spark, data_dir):
    """The restartable cleaned-article stream ends equal to the batch build, and the corpus
    stream's index equals a full rebuild."""
    folder = os.path.join(data_dir, "sf0.01")
    streamed = _rows(corpus.cleaned_articles_stream(spark, folder).collect())
    batch = _rows(corpus.cleaned_articles(spark, folder).collect())
    assert streamed == batch
    synced = _rows(retrieval.streaming_index_sync(spark, folder).collect())
    rebuilt = _rows(retrieval.chunk_index_build(spark, folder).collect())
    assert synced == rebuilt
    assert _rows(retrieval.chunk_index_sync(spark, folder).collect()) == rebuilt
    refreshed = _rows(retrieval.incremental_chunk_refresh(spark, folder).collect())
    assert refreshed == _rows(retrieval.article_chunking(spark, folder).collect())

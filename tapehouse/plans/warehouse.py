"""Catalog queries: table registration, staging views, data quality tests and freshness checks."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapehouse.feeds import NEWS, STOCK_CURRENCY
from tapehouse.jobs.layers import rebuild_gold
from tapehouse.jobs.warehouse import Warehouse
from tapehouse.operators import checks, staging
from tapehouse.operators.comentions import extract_ticker_mentions
from tapehouse.operators.freshness import FreshnessLimits
from tapehouse.operators.picking import union_all
from tapehouse.plans import sql
from tapehouse.sources.dataset import Dataset

# Reference time for the built-in freshness reports, fixed to make them reproducible.
REPORT_TIME = datetime(2024, 3, 6, tzinfo=UTC)
REPORT_TIME_LITERAL = f"TIMESTAMP '{REPORT_TIME:%Y-%m-%d %H:%M:%S}'"


def register_tables_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Register the silver tables in the catalog for SQL access and return their metadata.

    The tables are external, so no files are moved. Registration is idempotent and runs twice to
    simulate a redeployment.
    """
    warehouse = Warehouse.at(spark, root)
    tables = Dataset(spark, data_dir).record_tables()
    warehouse.register_silver(tables)
    warehouse.register_silver(tables)
    return warehouse.describe()


REGISTERED_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, true AS is_external,
        (SELECT string_agg(name, ',' ORDER BY cid) FROM pragma_table_info('{table}'))
            AS column_names,
        count(*) AS row_count, make_timestamp(epoch_us(max(event_time))) AS newest_event_time
    FROM {table}
    """
    for name, table in [
        ("stocks", "stock_bars"),
        ("news_posts",) * 2,
        ("fx_rates",) * 2,
    ]
)


def document_tables_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Document silver, gold and the news staging view in the catalog, and write a data dictionary.

    The dictionary lists each silver and gold column's type, catalog descriptions and null count,
    so that users can assess a column before depending on it.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, root)
    warehouse.register_silver(data.record_tables())
    warehouse.register_gold(rebuild_gold(warehouse.lake, data.bars(), data.news()))
    warehouse.stage(staging.STAGED_NEWS)
    return warehouse.lake.publish(
        "audits/data_dictionary", warehouse.dictionary()
    ).read()


def stage_stocks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create the stock bars staging view over the registered silver table.

    The view gives downstream models stable types and a surrogate key hashed from the ticker and
    poll time. Bars with a null ticker are excluded.
    """
    data = Dataset(spark, data_dir)
    return _stage_from_catalog(Warehouse.at(spark, root), data, staging.STAGED_STOCKS)


# The SQL for each staging view selects every column except the read timestamp.
STAGED_STOCKS_SQL = f"""
SELECT md5(ticker || '-' || coalesce(epoch_ms::VARCHAR, '<null>')) AS stock_id,
    ticker, open, high, low, close, volume, {sql.TIMESTAMP_FROM_EPOCH_MS} AS timestamp
FROM stock_bars WHERE ticker IS NOT NULL
"""


def stage_news(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Create the news staging view directly over the silver files.

    The surrogate key is a hash of the id and the raw ``published_at`` string. That string is also
    parsed to a timestamp, or null if it is not ISO-8601. Articles with a null id are excluded.
    """
    silver_table = Dataset(spark, data_dir).records(NEWS)
    return Warehouse.at(spark, root).stage(staging.STAGED_NEWS, by_path=silver_table)


STAGED_NEWS_SQL = f"""
SELECT md5(id || '-' || coalesce(published_at, '<null>')) AS news_id, id, title, description,
    content, author, source, url, image_url AS url_to_image, {sql.PUBLISHED_AT} AS published_at,
    sentiment_polarity AS sentiment_score, sentiment_subjectivity
FROM news_posts WHERE id IS NOT NULL
"""


def stage_fx(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create the FX rates staging view over the registered silver table.

    The surrogate key is a hash of the currency pair and poll time. Quotes with a null currency
    code are excluded.
    """
    return _stage_from_catalog(
        Warehouse.at(spark, root), Dataset(spark, data_dir), staging.STAGED_FX
    )


STAGED_RATES_SQL = f"""
SELECT md5(concat_ws('-', base, target, coalesce(epoch_ms::VARCHAR, '<null>'))) AS fx_rate_id,
    base AS base_currency, target AS target_currency, rate, {sql.TIMESTAMP_FROM_EPOCH_MS} AS timestamp
FROM fx_rates WHERE base IS NOT NULL AND target IS NOT NULL
"""


def staging_build_and_test_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build all staging views and run uniqueness and not-null tests on their keys.

    Every test runs even if others fail, and each result is stored with its failure count.
    """
    warehouse = Warehouse.at(spark, root)
    warehouse.register_silver(Dataset(spark, data_dir).record_tables())
    return warehouse.build_and_test()


STAGING_TESTS_SQL = f"""
WITH tested (model_name, column_name) AS (
    VALUES ('stg_stock_prices', 'stock_id'), ('stg_news_posts', 'news_id'),
        ('stg_news_posts', 'id'), ('stg_fx_rates', 'fx_rate_id')
),
counts AS (
    SELECT column_name, value, count(*) AS copies FROM (
        SELECT 'stock_id' AS column_name, stock_id AS value FROM ({STAGED_STOCKS_SQL})
        UNION ALL SELECT 'news_id', news_id FROM ({STAGED_NEWS_SQL})
        UNION ALL SELECT 'id', id FROM ({STAGED_NEWS_SQL})
        UNION ALL SELECT 'fx_rate_id', fx_rate_id FROM ({STAGED_RATES_SQL})
    ) GROUP BY ALL
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM (
    SELECT model_name, column_name, test_name, coalesce(sum(copies), 0)::BIGINT AS rows_tested,
        coalesce(sum(CASE WHEN test_name = 'unique' THEN (value IS NOT NULL AND copies > 1)::INT
            WHEN value IS NULL THEN copies END), 0)::BIGINT AS failures
    FROM (SELECT *, unnest(['unique', 'not_null']) AS test_name FROM tested)
    LEFT JOIN counts USING (column_name) GROUP BY ALL
)
"""


def source_freshness_job(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    now: datetime = REPORT_TIME,
    warn_after: timedelta = FreshnessLimits.warn,
    error_after: timedelta = FreshnessLimits.error,
) -> DataFrame:
    """Register the silver and gold tables and report each table's freshness as of ``now``.

    This catches streams that silently stop receiving input. Empty tables get the ``error`` status.
    The gold table is built first only if ``data_dir`` does not already contain one.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.at(spark, root)
    warehouse.register_silver(data.record_tables())
    warehouse.register_gold(
        data.gold() or rebuild_gold(warehouse.lake, data.bars(), data.news())
    )
    return warehouse.freshness(now, FreshnessLimits(warn_after, error_after))


SOURCE_FRESHNESS_SQL = f"""
WITH {sql.BARS}, {sql.NEWS}, {sql.RATES}
SELECT *, date_diff('microsecond', newest_time, {REPORT_TIME_LITERAL}) / 1e6 AS age_seconds,
    {sql.freshness_status("age_seconds")} AS status
FROM (
    SELECT 'silver' AS layer, 'stocks' AS table_name, max(event_time) AS newest_time FROM bars
    UNION ALL SELECT 'silver', 'news_posts', max(event_time) FROM news
    UNION ALL SELECT 'silver', 'fx_rates', max(event_time) FROM rates
    UNION ALL SELECT 'gold', 'stock_prices', max({sql.WINDOW_START}) + INTERVAL 5 MINUTE FROM bars
)
"""


def union_feed_events(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Union the three feeds into one catalog table for cross-feed queries.

    Each record becomes an event with an entity and a measure. A rebuild overwrites the table.
    """
    events_df = staging.feed_events(Dataset(spark, data_dir).all_records())
    return Warehouse.at(spark, root).database.materialize_table(
        "feed_events", events_df
    )


FEED_EVENTS_SQL = f"""
WITH {sql.BARS}, {sql.NEWS}, {sql.RATES}
SELECT 'stock-prices' AS feed, ticker AS entity, NULL AS counterpart, close AS measure, volume,
    event_time
FROM bars
UNION ALL SELECT 'news-posts', id, NULL, sentiment_polarity, NULL, event_time FROM news
UNION ALL SELECT 'fx-rates', base, target, rate, NULL, event_time FROM rates
"""


def filter_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Materialize all FX rates as a table and create a view of the USD-based rates.

    The view references the table by name, so it reflects every rebuild and stores no data.
    """
    warehouse = Warehouse.at(spark, root)
    rates_df = (
        Dataset(spark, data_dir).rates().select("base", "target", "rate", "event_time")
    )
    warehouse.database.materialize_table("rates", rates_df)
    return warehouse.derive_view("dollar_rates", "rates", "base", "USD")


DOLLAR_RATES_SQL = f"""
WITH {sql.RATES} SELECT base, target, rate, event_time FROM rates WHERE base = 'USD'
"""


def check_unique(
    spark: SparkSession, data_dir: str, table: str = "news_posts", column: str = "id"
) -> DataFrame:
    """Return duplicate primary key values with their counts. The check passes if there are none.

    Duplicate keys cause fan-out in joins. Nulls are handled by ``check_not_null``.
    """
    return checks.check_unique(Dataset(spark, data_dir).named(table), column)


DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS row_count FROM news_posts WHERE id IS NOT NULL
GROUP BY id HAVING row_count > 1
"""


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    table: str = "stock_bars",
    columns: Sequence[str] = ("ticker", "close", "event_time"),
) -> DataFrame:
    """Return one row per null value in the required columns. The check passes if there are none.

    The ingestion time is included so that each row can be traced to its source batch.
    """
    df = Dataset(spark, data_dir).named(table)
    output_cols = [name for name in df.columns if name in (*columns, "ingested_at")]
    return checks.check_not_null(df, columns).select("column_name", *output_cols)


MISSING_VALUES_SQL = f"WITH {sql.BARS} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, ticker, close, event_time, ingested_at
    FROM bars WHERE {name} IS NULL
    """ for name in ("ticker", "close", "event_time"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return join keys that violate referential integrity. The check passes if there are none.

    Reports tickers that are mentioned in articles but were never polled, with their article counts,
    and base currencies that are never the target of a USD quote, with their quote counts.
    """
    data = Dataset(spark, data_dir)
    fx_df = data.rates()
    is_usd = col("base") == STOCK_CURRENCY
    relationships = {
        "ticker_is_polled": (
            extract_ticker_mentions(data.news()),
            "ticker",
            data.bars(),
            "ticker",
        ),
        "base_has_dollar_rate": (
            fx_df.filter(~is_usd),
            "base",
            fx_df.filter(is_usd),
            "target",
        ),
    }
    return union_all(
        checks.check_relationships(*check_args).select(
            lit(name).alias("relationship"), "*"
        )
        for name, check_args in relationships.items()
    )


UNMATCHED_VALUES_SQL = f"""
SELECT 'ticker_is_polled' AS relationship, ticker AS value, count(DISTINCT id) AS row_count
FROM (SELECT id, unnest({sql.MENTIONED_TICKERS}) AS ticker FROM news_posts WHERE id <> '')
ANTI JOIN stock_bars USING (ticker) GROUP BY ticker
UNION ALL SELECT 'base_has_dollar_rate', r.base, count(*)
FROM fx_rates r ANTI JOIN fx_rates d ON d.base = 'USD' AND d.target = r.base
WHERE r.base <> 'USD' GROUP BY r.base
"""


def _stage_from_catalog(
    warehouse: Warehouse, data: Dataset, model: staging.StagingModel
) -> DataFrame:
    warehouse.register_silver({model.feed: data.records(model.feed)})
    return warehouse.stage(model)

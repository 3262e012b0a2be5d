"""Currency conversion queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tapehouse.functions.times import HOUR
from tapehouse.operators import currencies
from tapehouse.plans import sql
from tapehouse.sources.dataset import Dataset

WINDOW_RATES = f"""{sql.QUOTES},
window_rates AS (
    SELECT window_start, base, target, avg(rate) AS avg_rate FROM quotes GROUP BY ALL
)"""


def prices_in_euro(
    spark: SparkSession, data_dir: str, currency: str = "EUR", max_age: timedelta = HOUR
) -> DataFrame:
    """Convert each bar's close to ``currency`` (EUR by default) at the rate as of its poll time.

    Uses the latest USD quote no older than ``max_age``. Bars without a matching quote are retained
    with a null converted close.
    """
    data = Dataset(spark, data_dir)
    return currencies.convert_closes(data.bars(), data.rates(), currency, max_age)


EURO_CLOSES_SQL = f"""
WITH {sql.BARS}, {sql.QUOTES},
euro AS (
    SELECT DISTINCT ON (event_time) event_time AS quoted_at, rate AS quoted
    FROM quotes WHERE base = 'USD' AND target = 'EUR' ORDER BY ingested_at DESC, rate DESC
)
SELECT ticker, event_time, close,
    if(event_time - quoted_at <= INTERVAL 1 HOUR, quoted, NULL) AS rate,
    if(rate IS NULL, NULL, quoted_at) AS rate_time, close * rate AS close_eur
FROM bars ASOF LEFT JOIN euro ON event_time >= quoted_at
WHERE ticker IS NOT NULL AND event_time IS NOT NULL
"""


def gold_in_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each window's average close to EUR, GBP, JPY and CHF for reporting.

    Only quotes from the same window are used. If there are none, the converted close is null.
    """
    data = Dataset(spark, data_dir)
    return currencies.convert_windows(data.bars(), data.rates())


CONVERTED_WINDOWS_SQL = f"""
WITH {sql.PRICED_BARS}, {WINDOW_RATES}
SELECT closes.*, avg_rate, avg_close * avg_rate AS converted_close
FROM (
    SELECT ticker, window_start, unnest(['EUR', 'GBP', 'JPY', 'CHF']) AS currency,
        avg(close) AS avg_close
    FROM priced GROUP BY ticker, window_start
) closes
LEFT JOIN window_rates r
    ON r.window_start = closes.window_start AND base = 'USD' AND target = currency
"""


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross rates implied by each window's USD quotes.

    For directly quoted pairs, a direct-to-implied ratio far from 1 indicates a stale or bad quote.
    """
    return currencies.compute_cross_rates(Dataset(spark, data_dir).rates())


CROSS_RATES_SQL = f"""
WITH {WINDOW_RATES}, legs AS (FROM window_rates WHERE base = 'USD' AND target <> 'USD')
SELECT a.window_start, a.target AS from_currency, b.target AS to_currency,
    b.avg_rate / a.avg_rate AS implied_rate, d.avg_rate AS direct_rate,
    direct_rate / implied_rate AS direct_to_implied
FROM legs a JOIN legs b ON b.window_start = a.window_start AND b.target <> a.target
LEFT JOIN window_rates d
    ON d.window_start = a.window_start AND d.base = a.target AND d.target = b.target
"""


def fx_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly USD rate for every currency, using multi-hop conversions where needed.

    Selects the best rate among the routes with the fewest hops. Currencies that are unreachable in
    a given hour get a null rate.
    """
    return currencies.find_conversion_routes(Dataset(spark, data_dir).rates())


CONVERSION_ROUTES_SQL = f"""
WITH RECURSIVE {sql.QUOTES},
hourly AS (
    SELECT date_trunc('hour', event_time) AS hour_start, base, target, avg(rate) AS rate
    FROM quotes WHERE base <> target GROUP BY ALL
),
steps AS MATERIALIZED (
    SELECT DISTINCT ON (hour_start, base, target) * FROM (
        SELECT *, false AS inverted FROM hourly
        UNION ALL SELECT hour_start, target, base, 1 / rate, true FROM hourly
    ) ORDER BY inverted
),
routes (hour_start, currency, hops, rate) USING KEY (hour_start, currency) AS (
    SELECT DISTINCT hour_start, base, 0, 1::DOUBLE FROM steps WHERE base = 'USD'
    UNION ALL
    SELECT s.hour_start, s.target, r.hops + 1, max(r.rate * s.rate)
    FROM routes r JOIN steps s ON s.hour_start = r.hour_start AND s.base = r.currency
    ANTI JOIN recurring.routes seen ON seen.hour_start = s.hour_start AND seen.currency = s.target
    GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT hour_start, base AS currency FROM steps)
LEFT JOIN routes USING (hour_start, currency)
"""


def fx_outlying_quotes(
    spark: SparkSession, data_dir: str, iqr_multiplier: float = currencies.MAX_SPREADS
) -> DataFrame:
    """Find quotes that are non-positive or far from the pair's hourly median relative to its IQR.

    Outliers distort their window's average rate. The median is null if an hour has no positive rate.
    """
    return currencies.find_outlier_quotes(
        Dataset(spark, data_dir).rates(), iqr_multiplier
    )


OUTLYING_QUOTES_SQL = f"""
WITH {sql.RATES}
SELECT base, target, event_time, rate,
    quantile_disc(rate, 0.5) FILTER (rate > 0) OVER pair_hour AS median_rate,
    rate / median_rate AS rate_ratio
FROM rates
WHERE base IS NOT NULL AND target IS NOT NULL AND event_time IS NOT NULL AND isfinite(rate)
WINDOW pair_hour AS (PARTITION BY base, target, date_trunc('hour', event_time))
QUALIFY rate <= 0 OR abs(rate - median_rate) > greatest(0.005::DOUBLE * median_rate, 5 * (
    quantile_disc(rate, 0.75) FILTER (rate > 0) OVER pair_hour
    - quantile_disc(rate, 0.25) FILTER (rate > 0) OVER pair_hour
))
"""

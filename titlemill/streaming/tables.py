"""Tables maintained by the streaming jobs. Read one with ``TABLE.read(spark, output_dir)``."""

from titlemill.operators.polled_metrics import WINDOW_SECONDS
from titlemill.sources.api_answers import PAPER_FIELDS
from titlemill.streaming.sinks import KeyedTable

_RATE_MERGE_EXPRS = {"n": "sum(n)", "rate": f"sum(n) / {WINDOW_SECONDS}"}


def _latest_value_exprs(order_by: str, *columns: str) -> dict[str, str]:
    """Build merge expressions that take each column from the latest row by ``order_by``."""
    return {name: f"max_by({name}, struct({order_by}))" for name in columns}


HITS = KeyedTable(
    "hits",
    """title_key string, byline string, n_seen bigint, first_row_id bigint,
    first_saved_at timestamp, last_saved_at timestamp""",
    keys=("title_key", "byline"),
    merges={
        "n_seen": "sum(n_seen)",
        "first_row_id": "min(first_row_id)",
        "first_saved_at": "min(first_saved_at)",
        "last_saved_at": "max(last_saved_at)",
    },
)

CATALOG = KeyedTable(
    "catalog",
    """paper_id string, response_id bigint, fetched_at timestamp, n_answers bigint, title string,
    abstract string, authors string, venue string, publisher string, pub_year int, doi string""",
    keys=("paper_id",),
    merges={
        "n_answers": "sum(n_answers)",
        **_latest_value_exprs(
            "fetched_at, response_id", "response_id", "fetched_at", *PAPER_FIELDS
        ),
    },
)

COUNTERS = KeyedTable(
    "counters",
    """request_type string, status string, n_requests bigint, n_exceptions bigint, n_items bigint,
    last_unixtime bigint""",
    keys=("request_type", "status"),
)

HISTOGRAM = KeyedTable(
    "histogram",
    "request_type string, le string, n bigint, n_total bigint, sum_seconds double",
    keys=("request_type", "le"),
)

STATUS_RATES = KeyedTable(
    "status_rates",
    "window_start timestamp, status string, n bigint, rate double",
    keys=("window_start", "status"),
    merges=_RATE_MERGE_EXPRS,
)

BUCKET_RATES = KeyedTable(
    "bucket_rates",
    "window_start timestamp, le string, n bigint, rate double",
    keys=("window_start", "le"),
    merges=_RATE_MERGE_EXPRS,
)

RUN_STATE = KeyedTable(
    "run_state",
    """tracking_id string, entry_kind string, entry_key string, experiment string, run_name string,
    entry_value string, metric_value double, ts timestamp, n_entries bigint, entry_id bigint""",
    keys=("tracking_id", "entry_kind", "entry_key"),
    merges={
        "n_entries": "sum(n_entries)",
        **_latest_value_exprs(
            "ts, entry_id", "ts", "entry_id", "experiment", "run_name"
        ),
        **_latest_value_exprs("ts, entry_id", "entry_value", "metric_value"),
    },
    partition_by=("entry_kind",),
)

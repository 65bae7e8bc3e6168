"""Entry points for warehouse jobs on a data directory. Tables are written to ``output_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.marts.access import get_mart_calendar, load_marts
from marketpanel.operators.reshape import union_by_name
from marketpanel.schemas import (
    AFFORDABILITY_INDEX,
    MARKET_MONTH,
    MARTS,
    RAW_RENT,
    RENT_UPDATES,
    UPDATE_ORDER,
)
from marketpanel.session import run_concurrently
from marketpanel.settings import (
    LAST_SURVEY_YEAR,
    REFRESH_CALENDAR,
    STORED_CALENDAR,
    Calendar,
)
from marketpanel.sources.feeds import FEEDS, Feed, with_history_start
from marketpanel.storage.scratch import materialize
from marketpanel.storage.warehouse import Warehouse

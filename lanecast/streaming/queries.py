"""Run the incremental jobs over the stored tables in `folder` as three successive batches.

Used to backfill a job from historical data. Each function returns the job's stored table. Calling
it again with the same `work_dir` resumes from the end of the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanecast.plans.analysis import Training, load_or_train_classifier
from lanecast.plans.staging import read_delivered
from lanecast.session import prepare_for_joins
from lanecast.sources import filesystem
from lanecast.sources.marketplace import ORDERS, read_marketplace
from lanecast.sources.store import TableStore
from lanecast.streaming.jobs import (
    ApprovalScoringStream,
    DailyDemandStream,
    OrderLineStream,
    OrderStatusStream,
    StateLateRateStream,
)
from lanecast.streaming.order_book import OrderBook
from lanecast.streaming.totals import DAILY_DEMAND, CorrectedTotals
from lanecast.workspace import estimated_bytes, result_folder

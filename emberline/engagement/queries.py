"""Engagement queries over the tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.engagement import overview
from emberline.forum.archive import read_archived_records
from emberline.forum.records import COMMENT, POST, UPDATE
from emberline.plans.concurrency import run_concurrently
from emberline.plans.layout import spread
from emberline.plans.lineage import new_scratch_path
from emberline.sources.tables import read_table

"""Synthetic data generators that use the extract in `data_dir` for sizing and source values."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import SEED
from tillhouse.domain import CUSTOMERS, ORDERS
from tillhouse.scratch import materialize
from tillhouse.sources.extract import Extract
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.namespaces import Namespace

"""Entry points for running the models on a dataset directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.models import destination, forecast, remaining_time, segments
from skytally.models import unusual_tracks as tracks
from skytally.operators.queries import enriched_flights
from skytally.sources.dataset import Dataset

TRAIN_BEFORE = datetime(2024, 1, 2)


def remaining_time_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return predicted and actual minutes to landing for flights held out from training."""
    dataset = Dataset(spark, data_dir)
    return remaining_time.backtest(dataset.flights(), dataset.airports(), train_before)


def missing_destination_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict destinations for recent flights and all flights with a missing destination."""
    dataset = Dataset(spark, data_dir)
    return destination.backtest(dataset.flights(), dataset.airports(), train_before)


def airport_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's forecast and actual hourly outbound traffic for the last day."""
    return forecast.backtest(Dataset(spark, data_dir).flights())


def airline_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's size, route length, regional share and segment (one of five)."""
    return segments.airline_segments(enriched_flights(spark, data_dir))


def unusual_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight's deviation from the typical path, altitude and speed of its route."""
    dataset = Dataset(spark, data_dir)
    return tracks.unusual_tracks(dataset.flights(), dataset.airports())

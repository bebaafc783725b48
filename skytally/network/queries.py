"""Entry points for running the network analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.analytics.queries import route_distances
from skytally.network import communities, components, paths
from skytally.network.graph import build_weighted_edges
from skytally.network.pagerank import pagerank
from skytally.operators.queries import flight_legs
from skytally.sources.dataset import Dataset


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return pagerank(build_weighted_edges(Dataset(spark, data_dir).flights()))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return components.airline_network_components(Dataset(spark, data_dir).flights())


def shortest_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum leg count and distance from the main hub to each reachable airport."""
    return paths.shortest_paths_from_hub(route_distances(spark, data_dir))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival at each airport from the main hub using observed flights."""
    return paths.earliest_arrival_from_hub(flight_legs(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each airport to a community (regional market)."""
    return communities.airport_communities(
        build_weighted_edges(Dataset(spark, data_dir).flights())
    )

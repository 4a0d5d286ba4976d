"""Upstream stages shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from themetide.operators.panel import Residuals, market_residuals
from themetide.operators.signals import cluster_signals
from themetide.plans.signals import build_signals
from themetide.plans.themes import adopt_cluster_map
from themetide.sources.market import Market
from themetide.sources.workspace import Workspace


def recent_residuals(spark: SparkSession, folder: str) -> Residuals:
    """Compute market-neutral returns for the most recent sessions."""
    return market_residuals(Market(spark, folder).bars())


def theme_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute signals for the manually curated themes without saving them."""
    market = Market(spark, folder)
    return cluster_signals(market.bars(), market.flows(), market.members())


def workspace_with_map(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace backed by the history in ``folder`` and save the curated themes as its cluster map."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark, market)
    adopt_cluster_map(workspace, market.members())
    return workspace


def workspace_with_signals(spark: SparkSession, folder: str) -> Workspace:
    """Create a scratch workspace backed by the history in ``folder`` and save signals for the curated themes."""
    market = Market(spark, folder)
    workspace = Workspace.scratch(spark, market)
    build_signals(workspace, market.members())
    return workspace

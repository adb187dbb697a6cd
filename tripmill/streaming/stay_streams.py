"""Daily stay metrics, updated incrementally as each agent's stays arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.clock import format_month
from tripmill.operators.weighting import weighted_mean
from tripmill.plans.stays import NEAR_HOME_COLUMN, aggregate_agent_days_near_home
from tripmill.plans.trips import HOME_STATE
from tripmill.sources.feeds import InputRoot
from tripmill.streaming.runner import StreamJob, replay, upsert


class StayMetricStream(StreamJob):
    """Maintain the daily population and minutes spent near home for each home SA2.

    A higher weight also applies to an agent's earlier minutes, so zone totals are not additive across batches.
    Agent-day aggregates are stored by day and used to recompute the totals for the days a batch affects.
    """

    name = "stream_stay_metrics"

    def partition(self) -> Column:
        return format_month("file_date")

    def stream(self) -> DataFrame:
        return self.arriving("stays").filter(
            F.col(NEAR_HOME_COLUMN) & F.col("home_sa2").startswith(HOME_STATE)
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        agent_days_table = self.stored_table("agent_days", F.col("file_date"))
        batch_agent_days = aggregate_agent_days_near_home(batch_df)
        affected_days = agent_days_table.partitions_of(batch_df, before=version)
        merged_agent_days = (
            agent_days_table.stored(
                batch_agent_days.schema, affected_days, before=version
            )
            .unionByName(batch_agent_days)
            .groupBy("file_date", "agent_id", "home_sa2")
            .agg(F.sum("minutes").alias("minutes"), F.max("weight").alias("weight"))
        )
        updated_agent_days, _ = agent_days_table.replace(
            version, merged_agent_days, affected_days
        )
        metrics = (
            updated_agent_days.filter(F.col("weight") >= 1)
            .groupBy("file_date", "home_sa2")
            .agg(
                F.sum("weight").alias("unique_agents"),
                F.sum(F.col("minutes") * F.col("weight")).alias("total_duration_mins"),
                weighted_mean(F.col("minutes")).alias("mean_stay_duration"),
            )
        )
        upsert(self.table, version, metrics, ["file_date", "home_sa2"])


def stream_stay_metrics(spark: SparkSession, root: InputRoot) -> DataFrame:
    """Stream the stay feed and return daily stay metrics per home SA2."""
    return replay(StayMetricStream, spark, root)

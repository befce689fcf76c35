"""Temporary storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deedflow.sources.folders import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedflow-"))
    return sc.getCheckpointDir()


class Scratch(Folder):
    """A uniquely named temporary folder in the checkpoint directory, or hidden under `parent`.

    When used as a context manager, it is deleted on exit. Otherwise it is left in place so that
    DataFrames can keep reading from it.
    """

    def __init__(self, spark: SparkSession, parent: Folder | None = None):
        name = f"deedflow-{uuid4().hex}"
        location = (
            parent / f"_{name}" if parent else f"{get_checkpoint_dir(spark)}/{name}"
        )
        super().__init__(spark, location)
        self._stored: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        self.create()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._root, True)

    def new_location(self) -> str:
        return self / uuid4().hex

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back.

        This truncates its lineage and gives Spark accurate size statistics, so a join broadcasts
        it if it is under the session's broadcast threshold and shuffles it otherwise.
        """
        location = self.new_location()
        df.write.parquet(location)
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(location)
        self._stored[materialized_df] = location
        return materialized_df

    def store_bucketed(self, df: DataFrame, column: str) -> DataFrame:
        """Materialize like `store`, bucketed by `column` to avoid a shuffle when joining on it."""
        spark = df.sparkSession
        table_name = f"deedflow_{uuid4().hex}"
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = (
            df.repartition(num_buckets, column)
            .write.bucketBy(num_buckets, column)
            .sortBy(column)
        )
        writer.saveAsTable(table_name, format="parquet", path=self.new_location())
        bucketed_df = spark.table(table_name)
        # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def free(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames from this folder's `store`. They cannot be read again."""
        for df in dfs:
            self._fs.delete(self._new_path(self._stored.pop(df)), True)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in its own scratch folder; see `Scratch.store`."""
    return Scratch(df.sparkSession).store(df)

"""Bucketed tables. When read through the catalog, they can be grouped by the bucket column without a shuffle."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter

from wakeline.sources.table import Table


class BucketedTable(Table):
    """A table that preserves its layout's bucketing across appends, merges and rewrites."""

    def _write(
        self,
        df: DataFrame,
        label: str,
        repartition_fn=None,
        in_place: DataFrame | None = None,
    ) -> list[str]:
        if in_place is not None:
            df = df.unionByName(in_place)
        return super()._write(df, label, self._by_bucket)

    def _by_bucket(self, df: DataFrame, partition_columns: list[str]) -> DataFrame:
        """Repartition by the bucket column. Bucketing uses the same hash, so each task writes one bucket file per day."""
        return df.repartition(self.layout.buckets, self.layout.bucket_by)

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        """Write via a temporary external table, as `bucketBy` requires `saveAsTable`. Dropping it keeps the files."""
        temp_table_name = f"wakeline_write_{uuid.uuid4().hex}"
        try:
            writer.bucketBy(self.layout.buckets, self.layout.bucket_by).sortBy(
                *self.layout.key
            )
            writer.saveAsTable(temp_table_name, format="parquet", path=path)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table_name}")

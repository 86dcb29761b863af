"""Read and write catalog exports partitioned by database, with the database name stored only in the path.

Partition folders are named ``database=db-<name>``. The name is URL-encoded with ``~`` in place of ``%``, which keeps
paths ASCII-only and avoids double escaping. File systems limit the length of a folder name, so long names are split
across nested folders ``database2=db-<more>``, ``database3=db-<more>`` and so on.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    spark_partition_id,
    substring,
    url_decode,
)
from pyspark.sql.types import StructType

from grantwatch.sources.formats import create_export_reader, create_export_writer

_FOLDER_LEVEL_PATTERN = r"/database\d*=db-"
_CHARACTERS_PER_LEVEL = 200


def read_database_folders(
    spark: SparkSession, root: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read all database folders in one scan. Filtering on ``database_name`` prunes the other databases' files."""
    file_schema = StructType(
        [field for field in schema if field.name != "database_name"]
    )
    df = create_export_reader(spark, file_schema, file_format).load(
        root, recursiveFileLookup=True
    )
    name_segments = regexp_extract_all(
        "_metadata.file_path", lit(f"{_FOLDER_LEVEL_PATTERN}([^/]*)")
    )
    database_name = url_decode(
        replace(array_join(name_segments, ""), lit("~"), lit("%"))
    )
    return df.withColumn("database_name", database_name).select(*schema.names)


def write_database_folders(
    df: DataFrame, root: str, file_format: str = "parquet"
) -> None:
    """Write one folder per exact database name. Small databases get one file; large ones are split across several."""
    encoded_name = expr(
        "replace(replace(url_encode(database_name), '*', '%2A'), '%', '~')"
    )
    max_name_length = df.agg(F.max(length(encoded_name))).first()[0] or 1
    partition_cols = {
        f"database{level + 1 if level else ''}": concat(
            lit("db-"),
            substring(
                encoded_name, level * _CHARACTERS_PER_LEVEL + 1, _CHARACTERS_PER_LEVEL
            ),
        )
        for level in range(ceil(max_name_length / _CHARACTERS_PER_LEVEL))
    }
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_partitions, "database_name", "_origin"
    )
    output_df = repartitioned.withColumns(partition_cols).drop(
        "database_name", "_origin"
    )
    create_export_writer(output_df, file_format).partitionBy(*partition_cols).save(root)

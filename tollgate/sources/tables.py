"""Reading the landed tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Reads are lazy, so Catalyst prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_tripdata")


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_tripdata")


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_csv_lines")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def product_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_responses")

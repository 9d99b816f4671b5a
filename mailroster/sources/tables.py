"""Parquet input tables, each stored as a file or directory at ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from mailroster.schemas import SHOP_EMAIL, SHOP_TABLES, TABLES, SchemaMismatch
from mailroster.session import resolve_hadoop_path

# A file's path, size and modification time.
FileState = tuple[str, int, int]


class Shop:
    """The shop's six tables. Each is loaded lazily, so a job requires only the tables it reads.

    ``files`` lists the tables' source files, and is empty when the files alone do not determine their contents.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        list_files: Callable[[], list[FileState]] = list,
    ) -> None:
        self.table = cache(open_table)
        self.files = list_files

    def with_tables(self, **overrides: DataFrame) -> Shop:
        """Return a copy of the shop with the given tables replaced, keyed by full table name."""
        return Shop(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def lines(self) -> DataFrame:
        return self.table("shop_orders_products")

    @property
    def accounts(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def addresses(self) -> DataFrame:
        return self.table("shop_address_book")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("shop_newsletter_recipients")

    @property
    def countries(self) -> DataFrame:
        return self.table("shop_countries")

    @property
    def contacts(self) -> DataFrame:
        """``customers_id`` and ``email`` of every account, order and subscription."""
        accounts, orders, subscriptions = (
            df.selectExpr("customers_id", f"{SHOP_EMAIL} AS email")
            for df in (self.accounts, self.orders, self.subscriptions)
        )
        return accounts.union(orders).union(subscriptions)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Return a ``Shop`` backed by the tables in ``data_dir``."""

    def list_files() -> list[FileState]:
        file_states = []
        for table in SHOP_TABLES:
            fs, path = resolve_hadoop_path(spark, table_path(data_dir, table))
            for uri in (
                sorted(shop.table(table).inputFiles()) if fs.exists(path) else ()
            ):
                status = fs.getFileStatus(resolve_hadoop_path(spark, unquote(uri))[1])
                file_states.append((uri, status.getLen(), status.getModificationTime()))
        return file_states

    shop = Shop(lambda table: read_table(spark, data_dir, table), list_files)
    return shop


def read_group_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot of the mailing groups taken when ``data_dir`` was created."""
    return read_table(spark, data_dir, "group_receivers")


def check_table(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise ``SchemaMismatch`` if a declared column is missing from the table's files or has the wrong type.

    Reading with the declared schema alone would silently fill a missing column with nulls.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in TABLES[table]
    }
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")

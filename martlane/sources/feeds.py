"""Distributor feeds described as data, and readers that check their schemas.

Each distributor exports its own column names. A :class:`SalesFeed` or
:class:`StockFeed` preset says which raw column feeds which mart column, how
long the pack suffix on item names is and which columns the marts drop, so a
third distributor needs a new preset, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class FeedSchemaError(ValueError):
    """A feed lacks a required column or carries it with another type."""


@dataclass(frozen=True)
class SalesFeed:
    distributor: str
    table: str
    rank: int
    date: str
    time: str
    manuf_date: str
    manuf_time: str
    units: str
    forecast: str
    net_sales: str
    sales_value: str | None
    suffix_length: int
    schema: tuple[tuple[str, str], ...]

    @property
    def passthrough(self) -> dict[str, str]:
        """Mart columns copied from a raw column of the same meaning."""
        return {
            "Sales_person": "SALES_PERSON",
            "Sub_Product": "ITEM_NAME",
            "Customer_Name": "CUSTOMER_NAME",
            "Branch": "BRANCH",
            "Net_Profit": "NET_PROFIT",
            "Gross_Profit": "GROSS_PROFIT",
        }


@dataclass(frozen=True)
class StockFeed:
    distributor: str
    table: str
    rank: int
    item: str
    branch: str
    qty: str
    value: str
    expiry: str
    batch: str
    dropped: tuple[str, ...]
    suffix_length: int
    sub_product: str
    key_prefix: str
    number_column: str
    id_column: str
    schema: tuple[tuple[str, str], ...] = field(default=())


# Column names and types of APL's sales export.
APL_SALES = SalesFeed(
    distributor="APL", table="apl_sales_feed", rank=0,
    date="TRANSACTION_DATE", time="TRANSACTION_TIME",
    manuf_date="MANUF_DATE", manuf_time="MANUF_TIME",
    units="SALES_UNIT", forecast="SALES_FORECAST",
    net_sales="NET_SALES", sales_value="SALES_VALUE", suffix_length=0,
    schema=(
        ("TRANSACTION_DATE", "date"), ("TRANSACTION_TIME", "string"),
        ("MANUF_DATE", "date"), ("MANUF_TIME", "string"),
        ("SALES_PERSON", "string"), ("ITEM_NAME", "string"),
        ("CUSTOMER_NAME", "string"), ("BRANCH", "string"),
        ("SALES_FORECAST", "bigint"), ("SALES_UNIT", "bigint"),
        ("SALES_VALUE", "bigint"), ("NET_SALES", "bigint"),
        ("NET_PROFIT", "bigint"), ("GROSS_PROFIT", "bigint"),
    ),
)

# Column names and types of KFTD's sales export. Its SALES_VALUE is already the
# net value, and item names end in a 7-character pack suffix.
KFTD_SALES = SalesFeed(
    distributor="KFTD", table="kftd_sales_feed", rank=1,
    date="POSTING_DATE", time="POSTING_TIME",
    manuf_date="MANUFACTURING_DATE", manuf_time="MANUFACTURING_TIME",
    units="SALES_UNITS", forecast="FORECAST_SALES_UNIT",
    net_sales="SALES_VALUE", sales_value=None, suffix_length=7,
    schema=(
        ("POSTING_DATE", "date"), ("POSTING_TIME", "string"),
        ("MANUFACTURING_DATE", "date"), ("MANUFACTURING_TIME", "string"),
        ("SALES_PERSON", "string"), ("ITEM_NAME", "string"),
        ("CUSTOMER_NAME", "string"), ("BRANCH", "string"),
        ("FORECAST_SALES_UNIT", "bigint"), ("SALES_UNITS", "bigint"),
        ("SALES_VALUE", "bigint"), ("NET_PROFIT", "bigint"),
        ("GROSS_PROFIT", "bigint"),
    ),
)

# APL's stock export: descriptive codes the mart drops, then the stock facts.
APL_STOCK = StockFeed(
    distributor="APL", table="apl_stock_feed", rank=0,
    item="ITEM_NAME", branch="BRANCH", qty="AVAILABLE_QTY",
    value="AVAILABLE_VALUE", expiry="EXPDATE", batch="BATCH",
    dropped=("PRINCIPAL", "BUSINESS_DIVISION_1", "BUSINESS_DIVISION_2",
             "ZP_ITEM_CODE", "BATCH", "WAREHOUSE_CODE"),
    suffix_length=0, sub_product="ITEM_NAME",
    key_prefix="APL_", number_column="APL_number", id_column="APL_ID",
    schema=(
        ("PRINCIPAL", "string"), ("BUSINESS_DIVISION_1", "string"),
        ("BUSINESS_DIVISION_2", "string"), ("ZP_ITEM_CODE", "string"),
        ("ITEM_NAME", "string"), ("BATCH", "string"),
        ("WAREHOUSE_CODE", "string"), ("BRANCH", "string"),
        ("AVAILABLE_QTY", "bigint"), ("AVAILABLE_VALUE", "bigint"),
        ("EXPDATE", "date"), ("Date_Updated", "date"),
        ("Value_obsoleted", "bigint"),
    ),
)

# KFTD's stock export: the sub-product hides in Material_Description behind a
# 7-character suffix, and the branch is called Cabang.
KFTD_STOCK = StockFeed(
    distributor="KFTD", table="kftd_stock_feed", rank=1,
    item="Material_Description", branch="Cabang", qty="Qty_Conv_Unrestricted",
    value="Total_Value_Stock_Unrestricted", expiry="SLED_BBD", batch="Batch_SAP",
    dropped=("Batch_SAP", "Principle", "Nama_Principle", "Plant",
             "Date_Manufacture", "Storage_Location", "Material_Number",
             "Material_Description"),
    suffix_length=7, sub_product="Sub_Product_KFTD",
    key_prefix="KFTD_", number_column="KFTD_number", id_column="KFTD_ID",
    schema=(
        ("Batch_SAP", "string"), ("Principle", "string"),
        ("Nama_Principle", "string"), ("Plant", "string"),
        ("Material_Number", "bigint"), ("Material_Description", "string"),
        ("Cabang", "string"), ("Storage_Location", "string"),
        ("Date_Manufacture", "date"), ("Qty_Conv_Unrestricted", "bigint"),
        ("Total_Value_Stock_Unrestricted", "bigint"), ("SLED_BBD", "date"),
        ("Date_Updated", "date"), ("Value_obsoleted", "bigint"),
    ),
)

SALES_FEEDS = (APL_SALES, KFTD_SALES)
STOCK_FEEDS = (APL_STOCK, KFTD_STOCK)

EMPLOYEE_ROSTER = ("employee_roster",
                   (("EMPLOYEE_CODE", "string"), ("EMPLOYEE_NAME", "string")))
DISTRIBUTOR_LIST = ("distributor_list", (("Distributor", "string"),))
SUB_PRODUCT_LIST = ("sub_product_list",
                    (("Sub_Product", "string"), ("Product", "string")))
CUSTOMER_MASTER = ("customer_master", (("OUTLET_ID", "bigint"), ("OUTLET_NAME", "string")))
SALES_TARGETS = ("sales_targets",
                 (("TARGET_MONTH", "date"), ("TARGET_LEVEL", "string"), ("TARGET_NAME", "string"),
                  ("TARGET_NET_SALES", "bigint"), ("ISSUED_ON", "date")))
UNIT_COSTS = ("unit_costs", (("SUB_PRODUCT", "string"), ("VALID_FROM", "date"), ("UNIT_COST", "bigint")))


def ddl_schema(columns: tuple[tuple[str, str], ...]) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in columns))


def check_columns(df: DataFrame, columns: tuple[tuple[str, str], ...], what: str) -> DataFrame:
    """Fail unless ``df`` has every required column with its declared type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    expected = ddl_schema(columns)
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise FeedSchemaError(f"{what}: " + "; ".join(problems))
    return df


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_checked(spark: SparkSession, source_dir: str, table: str,
                 columns: tuple[tuple[str, str], ...]) -> DataFrame:
    """Read a Parquet table and check its required columns and types."""
    df = spark.read.parquet(table_path(source_dir, table))
    return check_columns(df, columns, table)


class Inputs:
    """The raw tables of one source folder, read lazily and schema-checked."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def sales_feed(self, feed: SalesFeed) -> DataFrame:
        return read_checked(self.spark, self.source_dir, feed.table, feed.schema)

    def stock_feed(self, feed: StockFeed) -> DataFrame:
        return read_checked(self.spark, self.source_dir, feed.table, feed.schema)

    @property
    def apl_sales(self) -> DataFrame:
        return self.sales_feed(APL_SALES)

    @property
    def kftd_sales(self) -> DataFrame:
        return self.sales_feed(KFTD_SALES)

    @property
    def apl_stock(self) -> DataFrame:
        return self.stock_feed(APL_STOCK)

    @property
    def kftd_stock(self) -> DataFrame:
        return self.stock_feed(KFTD_STOCK)

    @property
    def employees(self) -> DataFrame:
        return read_checked(self.spark, self.source_dir, *EMPLOYEE_ROSTER)

    @property
    def distributors(self) -> DataFrame:
        return read_checked(self.spark, self.source_dir, *DISTRIBUTOR_LIST)

    @property
    def sub_products(self) -> DataFrame:
        return read_checked(self.spark, self.source_dir, *SUB_PRODUCT_LIST)

    @property
    def customer_master(self) -> DataFrame:
        return read_checked(self.spark, self.source_dir, *CUSTOMER_MASTER)

    @property
    def sales_targets(self) -> DataFrame:
        return read_checked(self.spark, self.source_dir, *SALES_TARGETS)

    @property
    def unit_costs(self) -> DataFrame:
        return read_checked(self.spark, self.source_dir, *UNIT_COSTS)

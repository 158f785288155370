"""The retail star schema: source tables, warehouse tables and their roles.

Every dimension is described by a :class:`DimensionSpec` that names its
surrogate key, business id, optional parent and tracked attributes.  The
operators only ever look at a spec, so they work for any star schema; the
retail model below is one instance of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

OPEN = "Y"
CLOSED = "N"

TYPE1 = "type1"
TYPE2 = "type2"

AUDIT_COLUMNS = ("open_close_cd", "row_insrt_tms", "row_updt_tms")

# Dates of the full dimension snapshots carried by the source tables.
SNAPSHOT_DATES = ("2023-10-01", "2023-11-01", "2023-12-01", "2024-01-01")


@dataclass(frozen=True)
class DimensionSpec:
    """Roles of one dimension's columns in the source and in the warehouse."""

    name: str
    source: str
    key: str
    id: str
    attributes: tuple[tuple[str, str], ...]
    policy: str
    parent: str | None = None
    parent_key: str | None = None
    parent_source_id: str | None = None

    @property
    def attribute_columns(self) -> list[str]:
        """Warehouse names of the tracked attributes, in table order."""
        return [w for _, w in self.attributes]

    @property
    def columns(self) -> list[str]:
        """Warehouse column order: key, id, parent key, attributes, audit."""
        cols = [self.key, self.id]
        if self.parent_key:
            cols.append(self.parent_key)
        return cols + self.attribute_columns + list(AUDIT_COLUMNS)

    @property
    def source_columns(self) -> list[str]:
        cols = ["id"]
        if self.parent_source_id:
            cols.append(self.parent_source_id)
        return cols + [s for s, _ in self.attributes]

    def schema(self) -> T.StructType:
        fields = [T.StructField(self.key, T.LongType()), T.StructField(self.id, T.LongType())]
        if self.parent_key:
            fields.append(T.StructField(self.parent_key, T.LongType()))
        fields += [T.StructField(w, T.StringType()) for w in self.attribute_columns]
        fields += [
            T.StructField("open_close_cd", T.StringType()),
            T.StructField("row_insrt_tms", T.TimestampNTZType()),
            T.StructField("row_updt_tms", T.TimestampNTZType()),
        ]
        return T.StructType(fields)


COUNTRY = DimensionSpec(
    name="country", source="countries", key="cntry_ky", id="cntry_id",
    attributes=(("country_desc", "cntry_desc"),), policy=TYPE2,
)
REGION = DimensionSpec(
    name="region", source="regions", key="rgn_ky", id="rgn_id",
    attributes=(("region_desc", "rgn_desc"),), policy=TYPE2,
    parent="country", parent_key="cntry_ky", parent_source_id="country_id",
)
STORE = DimensionSpec(
    name="store", source="stores", key="locn_ky", id="locn_id",
    attributes=(("store_desc", "locn_desc"),), policy=TYPE1,
    parent="region", parent_key="rgn_ky", parent_source_id="region_id",
)
CATEGORY = DimensionSpec(
    name="category", source="categories", key="ctgry_ky", id="ctgry_id",
    attributes=(("category_desc", "ctgry_desc"),), policy=TYPE2,
)
SUBCATEGORY = DimensionSpec(
    name="subcategory", source="subcategories", key="sub_ctgry_ky", id="sub_ctgry_id",
    attributes=(("subcategory_desc", "sub_ctgry_desc"),), policy=TYPE2,
    parent="category", parent_key="ctgry_ky", parent_source_id="category_id",
)
PRODUCT = DimensionSpec(
    name="product", source="products", key="pdt_ky", id="pdt_id",
    attributes=(("product_desc", "pdt_desc"),), policy=TYPE1,
    parent="subcategory", parent_key="sub_ctgry_ky", parent_source_id="subcategory_id",
)
CUSTOMER = DimensionSpec(
    name="customer", source="customers", key="customer_ky", id="customer_id",
    attributes=(
        ("customer_first_name", "customer_fst_nm"),
        ("customer_middle_name", "customer_mid_nm"),
        ("customer_last_name", "customer_lst_nm"),
        ("customer_address", "customer_addr"),
    ),
    policy=TYPE2,
)

# Parents always come before their children.
DIMENSIONS: tuple[DimensionSpec, ...] = (
    COUNTRY, REGION, STORE, CATEGORY, SUBCATEGORY, PRODUCT, CUSTOMER,
)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}
DIMENSIONS_BY_SOURCE = {d.source: d for d in DIMENSIONS}

# Source shape of the sales table (the purchases extract without extracted_at).
SALES_SOURCE_COLUMNS = (
    "id", "store_id", "product_id", "customer_id", "transaction_time",
    "quantity", "amount", "discount",
)
SALES_SOURCE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("amount", T.DecimalType(20, 2)),
    T.StructField("discount", T.DecimalType(20, 2)),
])

# Warehouse sales fact: sale id, resolved keys, measures and audit columns.
FACT_COLUMNS = (
    "sls_id", "locn_ky", "pdt_ky", "customer_ky", "transaction_time",
    "qty", "amt", "dscnt", "open_close_cd", "row_insrt_tms", "row_updt_tms",
)
FACT_SCHEMA = T.StructType([
    T.StructField("sls_id", T.LongType()),
    T.StructField("locn_ky", T.LongType()),
    T.StructField("pdt_ky", T.LongType()),
    T.StructField("customer_ky", T.LongType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
    T.StructField("qty", T.LongType()),
    T.StructField("amt", T.DecimalType(20, 2)),
    T.StructField("dscnt", T.DecimalType(20, 2)),
    T.StructField("open_close_cd", T.StringType()),
    T.StructField("row_insrt_tms", T.TimestampNTZType()),
    T.StructField("row_updt_tms", T.TimestampNTZType()),
])

# The monthly sales aggregate table.
AGGREGATE_SCHEMA = T.StructType([
    T.StructField("pdt_ky", T.LongType()), T.StructField("locn_ky", T.LongType()),
    T.StructField("ctgry_ky", T.LongType()), T.StructField("month_ky", T.IntegerType()),
    T.StructField("total_qty", T.LongType()), T.StructField("total_amt", T.DecimalType(30, 2)),
    T.StructField("total_dscnt", T.DecimalType(30, 2)),
    T.StructField("row_insrt_tms", T.TimestampNTZType()), T.StructField("row_updt_tms", T.TimestampNTZType()),
])

# Warehouse widths that are narrower than the source: descriptions hold 50
# characters, customer names and address 20, money fits DECIMAL(10,2).
DESCRIPTION_WIDTH = 50
CUSTOMER_TEXT_WIDTH = 20
MONEY_LIMIT = 100_000_000

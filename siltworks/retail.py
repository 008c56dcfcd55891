"""Retail deployment configuration: sources, input table schemas and default dates."""

from datetime import date, datetime
from functools import partial

from siltworks.model import Run, Source

DATABASE_NAME = "db-retail"
DATABASE_SCHEMA = "Retail"
FILE_SCHEMA = "FileIngest"

# Defaults for the jobs' time arguments: the June 2024 month-end close and the next nightly run.
MID_MONTH = datetime(2024, 6, 15)
LAST_DAY = date(2024, 6, 30)
MONTH_END = datetime(2024, 7, 1)
NIGHTLY_RUN = Run.from_stamp("2024-07-01_02-00-00")

# Models, descriptions and their bridge table arrive together and share a nullable composite key.
_PRODUCT_DESCRIPTION_KEY = ("product_model_id", "product_description_id", "culture")

_table = partial(Source, DATABASE_SCHEMA, database=DATABASE_NAME)

CUSTOMER = _table("Customer", ("customer_id",))
ADDRESS = _table("Address", ("address_id",))
CUSTOMER_ADDRESS = _table("CustomerAddress", ("customer_id", "address_id"))
PRODUCT = _table("Product", ("product_id",))
CATEGORY = _table("ProductCategory", ("product_category_id",))
MODEL = _table("ProductModel", _PRODUCT_DESCRIPTION_KEY, nullable_keys=True)
DESCRIPTION = _table("ProductDescription", _PRODUCT_DESCRIPTION_KEY, nullable_keys=True)
BRIDGE = _table(
    "ProductModelProductDescription", _PRODUCT_DESCRIPTION_KEY, nullable_keys=True
)
ORDER = _table("SalesOrderHeader", ("sales_order_id",))
LINE = _table("SalesOrderDetail", ("sales_order_id", "sales_order_detail_id"))
CUSTOMER_FEED = Source(
    FILE_SCHEMA, "CustomerSourceDrop", ("customer_id",), "feed_timestamp", is_file=True
)

# Largest first, so that a parallel load starts its longest jobs earliest.
DATABASE_SOURCES = (
    LINE,
    ORDER,
    CUSTOMER,
    ADDRESS,
    CUSTOMER_ADDRESS,
    PRODUCT,
    BRIDGE,
    DESCRIPTION,
    MODEL,
    CATEGORY,
)

FEED_COLUMNS = (
    "customer_id",
    "feed_timestamp",
    "full_name",
    "email_address",
    "loyalty_points",
    "member_number",
    "credit_limit",
    "signup_date",
    "postal_code",
    "notes",
    "fax",
)

# Maps each source name to the input table that contains its batches.
INPUT_TABLE = {
    CUSTOMER.name: "bronze_customer",
    ADDRESS.name: "bronze_address",
    CUSTOMER_ADDRESS.name: "bronze_customer_address",
    PRODUCT.name: "bronze_product",
    CATEGORY.name: "bronze_product_category",
    MODEL.name: "bronze_product_text",
    DESCRIPTION.name: "bronze_product_text",
    BRIDGE.name: "bronze_product_text",
    ORDER.name: "bronze_order_header",
    LINE.name: "bronze_order_detail",
    CUSTOMER_FEED.name: "bronze_customer_feed",
}

DATABASE_TABLES = tuple(
    dict.fromkeys(INPUT_TABLE[source.name] for source in DATABASE_SOURCES)
)

_DELIVERY_COLUMNS_DDL = "modified_date timestamp_ntz, batch_ts timestamp_ntz"

INPUT_SCHEMAS = {
    "bronze_customer": f"""
        customer_id bigint, name_style boolean, title string, first_name string,
        middle_name string, last_name string, suffix string, company_name string,
        sales_person string, email_address string, phone string, password_hash string,
        password_salt string, {_DELIVERY_COLUMNS_DDL}""",
    "bronze_address": f"""
        address_id bigint, address_line1 string, address_line2 string, city string,
        state_province string, country_region string, postal_code string, {_DELIVERY_COLUMNS_DDL}""",
    "bronze_customer_address": f"""
        customer_id bigint, address_id bigint, address_type string, {_DELIVERY_COLUMNS_DDL}""",
    "bronze_product": f"""
        product_id bigint, name string, product_number string, color string,
        standard_cost decimal(19,4), list_price decimal(19,4), size string, weight decimal(8,2),
        product_category_id bigint, product_model_id bigint, sell_start_date timestamp_ntz,
        sell_end_date timestamp_ntz, discontinued_date timestamp_ntz, {_DELIVERY_COLUMNS_DDL}""",
    "bronze_product_category": f"""
        product_category_id bigint, parent_product_category_id bigint, name string, {_DELIVERY_COLUMNS_DDL}""",
    "bronze_product_text": f"""
        source_table string, product_model_id bigint, product_description_id bigint,
        culture string, name string, catalog_description string, description string, {_DELIVERY_COLUMNS_DDL}""",
    "bronze_order_header": f"""
        sales_order_id bigint, revision_number tinyint, order_date timestamp_ntz,
        due_date timestamp_ntz, ship_date timestamp_ntz, status tinyint, online_order_flag boolean,
        sales_order_number string, purchase_order_number string, account_number string,
        customer_id bigint, ship_to_address_id bigint, bill_to_address_id bigint,
        ship_method string, credit_card_approval_code string, sub_total decimal(19,4),
        tax_amt decimal(19,4), freight decimal(19,4), total_due decimal(19,4), comment string,
        rowguid string, {_DELIVERY_COLUMNS_DDL}""",
    "bronze_order_detail": f"""
        sales_order_id bigint, sales_order_detail_id bigint, order_qty smallint, product_id bigint,
        unit_price decimal(19,4), unit_price_discount decimal(19,4), line_total decimal(38,6),
        {_DELIVERY_COLUMNS_DDL}""",
    "bronze_customer_feed": f"""
        record_id bigint, {", ".join(f"{name} string" for name in FEED_COLUMNS)},
        batch_ts timestamp_ntz""",
    "source_registry": """
        db_name string, schema_name string, table_name string, file_name string,
        source_type string, primary_key_columns string, watermark_column string,
        watermark_value string""",
    "run_reports": """
        report_id bigint, report_kind string, adf_name string, pipeline_name string,
        pipeline_group_id string, pipeline_run_id string, pipeline_trigger_type string,
        job_start_date timestamp_ntz, job_end_date timestamp_ntz, source_type string,
        db_name string, schema_name string, table_name string, file_name string,
        watermark_value string, new_watermark_value string, data_read bigint, data_written bigint,
        files_read bigint, files_written bigint, table_load_status string,
        pipeline_status string""",
    "lake_files": "file_path string, file_size bigint, modified_at timestamp_ntz, file_text string",
}

"""Table schemas, file headers and report labels.

All timestamps are timezone-naive (TIMESTAMP_NTZ), so results do not depend on
the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of the `status` column, and the filter option that matches both.
DELIVERED = "Livré"
UNDELIVERED = "Non Livré"
ALL_STATUSES = "Tous"

# Placeholder names for orders with an unknown customer or employee.
UNKNOWN_CUSTOMER = "Client Inconnu"
UNASSIGNED = "Non Assigné"

# Values of the `source` column.
DATABASE_SOURCE = "SQL_Server"
SHEET_SOURCE = "Excel_Orders"

# Worksheet headers accepted for each column, the preferred one first.
SHEET_HEADERS = {
    "order_id": ("Order ID", "OrderID"),
    "customer_id": ("Customer ID", "CustomerID", "Customer"),
    "employee_id": ("Employee ID", "EmployeeID", "Employee"),
    "order_date": ("Order Date", "OrderDate"),
    "shipped_date": ("Shipped Date", "ShippedDate"),
    "ship_name": ("Ship Name", "CompanyName_Backup"),
}

# Header for each column in CSV staging files and exports.
CSV_HEADERS = {
    "order_id": "OrderID",
    "customer_id": "CustomerID",
    "company_name": "CompanyName",
    "employee_id": "EmployeeID",
    "employee_name": "EmployeeName",
    "order_date": "OrderDate",
    "shipped_date": "ShippedDate",
    "source": "Source",
    "status": "Statut",
}

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CUSTOMERS = layout(customer_id=STRING, company_name=STRING)
EMPLOYEES = layout(employee_id=LONG, first_name=STRING, last_name=STRING)
HISTORY = layout(
    order_id=LONG,
    customer_id=STRING,
    employee_id=LONG,
    order_date=TIMESTAMP,
    shipped_date=TIMESTAMP,
)
CHANGES = layout(
    HISTORY,
    change_id=LONG,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    change_kind=STRING,
)
SHEET = layout(file_name=STRING, row_no=LONG, **dict.fromkeys(SHEET_HEADERS, STRING))
WORKBOOK_FILES = layout(file_name=STRING, saved_at=TIMESTAMP, content=BinaryType())
TEXT_FILES = layout(file_name=STRING, content=STRING)
REPORT_FILTERS = layout(filter_id=LONG, start_date=DATE, end_date=DATE, status=STRING)

RAW_STAGE = layout(
    order_id=STRING,
    customer_id=STRING,
    company_name=STRING,
    employee_id=STRING,
    employee_name=STRING,
    order_date=TIMESTAMP,
    shipped_date=TIMESTAMP,
    source=STRING,
)
MART = layout(RAW_STAGE, status=STRING)
MONTHLY_VOLUME = layout(month_end=DATE, status=STRING, volume=LONG)

"""Table loading with explicit schemas, date ranges, and stored tables."""

from cxlens.sources.schemas import SCHEMAS
from cxlens.sources.tables import Tables, as_date, between_dates, table_path

__all__ = ["SCHEMAS", "Tables", "as_date", "between_dates", "table_path"]

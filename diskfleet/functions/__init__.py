"""Column expressions shared by the operators: brands, calendar, paths."""

from diskfleet.functions.brands import BRAND_RULES, DEFAULT_BRAND, brand_of, has_prefix, with_brand
from diskfleet.functions.calendar import quarter_label, utc_date

__all__ = ["BRAND_RULES", "DEFAULT_BRAND", "brand_of", "has_prefix", "with_brand",
           "quarter_label", "utc_date"]

"""Lookup tables built from a run's configuration."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.operators import configuration, widths
from ledgerfold.settings import RunSettings
from ledgerfold.sources.tables import BillingTables


class Lookups:
    """Configuration lookups, each roughly the size of its source table or smaller.

    A lookup is broadcast if its source table is known to be small; otherwise Spark chooses the
    join strategy.
    """

    def __init__(self, tables: BillingTables, settings: RunSettings) -> None:
        self._tables = tables
        self._settings = settings

    @cached_property
    def companies(self) -> DataFrame:
        return self._from("invoicingcompany")

    @cached_property
    def revenue_codes(self) -> DataFrame:
        return self._from("revenuecode")

    @cached_property
    def policies(self) -> DataFrame:
        return self._from("rev_criteria", configuration.policies)

    @cached_property
    def account_region_codes(self) -> DataFrame:
        """IDs of the codes that at least one company may allocate by account region."""
        return self._from(
            "rev_criteria",
            lambda df: df.filter("region_criteria = 3").select("revenue_code_id"),
        )

    @cached_property
    def discount_links(self) -> DataFrame:
        return self._from("discount_rules", configuration.discount_links)

    @cached_property
    def company_regions(self) -> DataFrame:
        return self._from("company_regions", configuration.company_regions)

    @cached_property
    def sales_regions(self) -> DataFrame:
        return self._from("region_map", configuration.sales_regions)

    @cached_property
    def variables(self) -> DataFrame:
        return self._from("config_variables")

    @cached_property
    def company_settings(self) -> DataFrame:
        """Each company's defaults as of the run date, plus the ``adjustment`` pair."""
        variable_names = self._settings.variables
        adjustment = configuration.adjustment_pair(
            self._tables["config_variables"], variable_names
        )
        return self._from(
            "invoicingcompany",
            lambda _: self.company_defaults().withColumn("adjustment", adjustment),
        )

    @cached_property
    def widest_book(self) -> int:
        """Upper bound on the entry count of any extraction's book under this configuration."""
        table_names = ("revenuecode", "discount_rules", "region_map", "company_regions")
        items = widths.get_configured_items(
            *(self._tables[name] for name in table_names)
        )
        all_small = all(map(self._tables.is_small, table_names))
        return widths.compute_width_upper_bound(
            items.coalesce(1) if all_small else items
        )

    def revenue_codes_among(self, codes: DataFrame) -> DataFrame:
        """Return the revenue code lookup filtered to the IDs in ``codes``."""
        return self._from(
            "revenuecode", lambda df: df.join(codes, "revenue_code_id", "semi")
        )

    def company_defaults(self) -> DataFrame:
        companies = self._tables["invoicingcompany"].select("invoicing_co_id")
        run_date = F.lit(self._settings.run_date)
        variable_names = self._settings.variables
        return configuration.with_defaults(
            companies, self.variables, run_date, variable_names
        )

    def _from(
        self,
        table_name: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        lookup = transform(self._tables[table_name])
        return F.broadcast(lookup) if self._tables.is_small(table_name) else lookup

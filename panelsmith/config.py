"""Panel configuration and the contracts of the built tables."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelWindow:
    """The window and splicing options of one panel build.

    ``start_year``..``end_year`` bound every table; in the last year, quarterly
    tables end with ``last_quarter`` and monthly ones with ``last_month``, so a
    window can end inside an unfinished year.  With ``backfill`` on,
    quarterly sources are cut to ``cutover`` and later, and annual sources
    fill the years before it.
    """

    start_year: int = 2001
    end_year: int = 2025
    backfill: bool = True
    cutover: int = 2005
    name: str = "full"
    last_quarter: int = 4
    last_month: int = 12

    def __post_init__(self) -> None:
        if self.start_year > self.end_year:
            raise ValueError("start_year must not be after end_year")
        if not (1 <= self.last_quarter <= 4 and 1 <= self.last_month <= 12):
            raise ValueError("the last year needs a quarter of 1 to 4 and a month of 1 to 12")

    @property
    def quarters(self) -> int:
        return (self.end_year - self.start_year) * 4 + self.last_quarter

    @property
    def months(self) -> int:
        return (self.end_year - self.start_year) * 12 + self.last_month


# The three windows a build is usually run for.
PRESETS = {
    "standard": PanelWindow(2010, 2025, backfill=False, name="standard"),
    "extended": PanelWindow(2001, 2025, backfill=False, name="extended"),
    "full": PanelWindow(2001, 2025, backfill=True, name="full"),
}

@dataclass(frozen=True)
class TableSpec:
    """Contract of one built panel table."""

    name: str
    output_file: str
    frequency: str  # "Q" or "M"
    measures: tuple[str, ...]
    optional: tuple[str, ...] = field(default_factory=tuple)

    @property
    def period(self) -> str:
        return "month" if self.frequency == "M" else "quarter"

    @property
    def columns(self) -> tuple[str, ...]:
        return ("state", "state_abbr", "year", self.period, "date", *self.measures)

    @property
    def value_col(self) -> str:
        return self.measures[0]

    def expected_rows(self, areas: int, window: PanelWindow) -> int:
        return areas * (window.months if self.frequency == "M" else window.quarters)


# The five built tables, in build order.  ``output_file`` is the CSV name a
# cleaned or raw layer uses for the table.
TABLES = (
    TableSpec(
        "gdp_per_capita", "real_gdp_per_capita_by_state.csv", "Q",
        ("real_gdp_per_capita", "real_gdp_millions_chained_2017_dollars", "population"),
        optional=("real_gdp_millions_chained_2017_dollars", "population"),
    ),
    TableSpec(
        "income_per_capita", "personal_income_per_capita_by_state.csv", "Q",
        ("personal_income_per_capita",),
    ),
    TableSpec(
        "monthly_rate", "monthly_unemployment_rate_by_state.csv", "M",
        ("unemployment_rate", "margin_of_error"),
    ),
    TableSpec(
        "quarterly_rate", "unemployment_rate_by_state.csv", "Q",
        ("unemployment_rate", "margin_of_error"),
    ),
    TableSpec(
        "ownership", "homeownership_rate_by_state.csv", "Q",
        ("homeownership_rate", "margin_of_error"),
    ),
)
TABLES_BY_NAME = {t.name: t for t in TABLES}

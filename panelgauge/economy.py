"""Country panel configuration for the bundled jobs and reports."""

from panelgauge.spec import PanelSpec, YearRange

YEARS = YearRange(2013, 2022)

# The six core indicators, in storage and summation order.
FEATURES = (
    "gdp_per_capita_usd",
    "gdp_growth_pct",
    "life_expectancy",
    "school_enrollment_pct",
    "control_of_corruption",
    "trade_pct_gdp",
)

# By default, rescoring excludes the governance index and passes it through without imputation.
RESCORE_FEATURES = tuple(name for name in FEATURES if name != "control_of_corruption")

# Dashboard colour for each segment, in ascending order of mean score.
SEGMENT_COLOURS = {
    "Fragile States": "#B71C1C",
    "Developing Nations": "#EF6C00",
    "Transition Economies": "#F9A825",
    "Emerging Economies": "#00897B",
    "High-Income Stable": "#1565C0",
}
SEGMENT_NAMES = tuple(SEGMENT_COLOURS)

COUNTRIES = PanelSpec(
    entity="country_code", period="year", features=FEATURES, label="country_name"
)

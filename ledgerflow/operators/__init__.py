"""DataFrame-to-DataFrame operators built from native Spark plans."""

from ledgerflow.operators.chart import (
    chart_problems,
    checked_chart,
    checked_inputs,
    require_valid_chart,
    validated_chart,
)
from ledgerflow.operators.columns import (
    cell_as_number,
    drop_columns,
    missing_cell,
    normalize_names,
    rename_columns,
    tag_scenario,
)
from ledgerflow.operators.current import latest_versions
from ledgerflow.operators.filters import (
    cut_forecast,
    past_forecast,
    select_statement,
    select_versions,
    with_statement,
)
from ledgerflow.operators.lookup import (
    expand_relation,
    fits_broadcast,
    lookup_exact,
    lookup_join,
    lookup_levels,
    resolve_labels,
    salted_lookup_join,
)
from ledgerflow.operators.preview import preview
from ledgerflow.operators.reshape import period_columns, split_measures, unpivot_periods
from ledgerflow.operators.union import stack

__all__ = [
    "cell_as_number",
    "chart_problems",
    "checked_chart",
    "checked_inputs",
    "cut_forecast",
    "drop_columns",
    "expand_relation",
    "fits_broadcast",
    "latest_versions",
    "lookup_exact",
    "lookup_join",
    "lookup_levels",
    "missing_cell",
    "normalize_names",
    "past_forecast",
    "period_columns",
    "preview",
    "rename_columns",
    "require_valid_chart",
    "resolve_labels",
    "salted_lookup_join",
    "select_statement",
    "select_versions",
    "split_measures",
    "stack",
    "tag_scenario",
    "unpivot_periods",
    "validated_chart",
    "with_statement",
]

"""Composite scores, segments and reports for entity-by-period panels, on Spark."""

import sys

from pyspark import cloudpickle

from panelgauge.operators.placement import SegmentModel
from panelgauge.operators.scoring import ScoredPanel, ScoreModel, score_panel
from panelgauge.operators.segments import Segmentation, segment_panel
from panelgauge.spec import PanelSpec, YearRange

__all__ = [
    "PanelSpec",
    "ScoreModel",
    "ScoredPanel",
    "SegmentModel",
    "Segmentation",
    "YearRange",
    "score_panel",
    "segment_panel",
]

# Pickle the few functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

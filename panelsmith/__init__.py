"""panelsmith: Spark-native building blocks for entity x period panel datasets.

The package turns landed statistical series, text reports made for human
readers, worksheet rows and hand-assembled panel files into tidy tables keyed
by entity and period, with gap filling, source splicing, per-capita measures,
error margins, schema cleanup and quality grading.  Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function, so plans compose
with ``DataFrame.transform`` and stay inside Catalyst.
"""

from panelsmith.config import PanelWindow, PRESETS

__all__ = ["PanelWindow", "PRESETS"]

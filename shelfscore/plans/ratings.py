"""Plans that derive scores, segments and the supplier master from the metric tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfscore.functions.dates import MONTHLY, YTD
from shelfscore.operators import analysis, master, scoring, segmentation
from shelfscore.operators.series import Scope
from shelfscore.plans.metrics import MetricPlan
from shelfscore.session import run_concurrently
from shelfscore.sources.scratch import stage

MARGIN_TABLES = ("financial_metrics", "rebate_metrics")
SCORED_TABLES = (*MARGIN_TABLES, "purchase_order_metrics", "efficiency_metrics")

# All metric columns required by scoring, segmentation and the supplier master.
RATING_INPUTS = (
    *master.MASTER_INPUTS,
    *scoring.SCORING_INPUTS,
    *segmentation.SEGMENTATION_INPUTS,
)


class RatingPlan:
    """Builds each rating output independently, from only the keys, facts and measures it needs.

    Ratings use only owner-level totals: three of the 27 owner and level combinations.
    """

    def __init__(self, metrics: MetricPlan) -> None:
        self.metrics = metrics
        self.settings = metrics.settings

    def growth_totals(self) -> DataFrame:
        scope = self._scope("division")
        return self.metrics.combined(
            scope, ["financial_metrics"], scoring.GROWTH_INPUTS
        )

    def margin_totals(self) -> DataFrame:
        scope = self._scope("division")
        return self.metrics.combined(scope, MARGIN_TABLES, scoring.MARGIN_INPUTS)

    def scoring_params(self) -> DataFrame:
        return scoring.scoring_params(
            stage(self.margin_totals(), "totals"), self.settings
        )

    def supplier_ratios(
        self, granularities: Sequence[str] = (MONTHLY, YTD)
    ) -> DataFrame:
        scope = self._scope("principal", "division", granularities=granularities)
        return self._ratios(
            self.metrics.combined(scope, SCORED_TABLES, scoring.SCORING_INPUTS)
        )

    def supplier_segmentation(self) -> DataFrame:
        totals_df = self._wide_totals(segmentation.SEGMENTATION_INPUTS)
        return segmentation.supplier_segmentation(totals_df, self.settings)

    def segment_percentiles(self) -> DataFrame:
        totals_df = self._sales_totals(self.metrics.rated_scope)
        return segmentation.compute_metric_bounds(totals_df, self.settings)

    def master_ratios(self) -> DataFrame:
        return master.master_ratios(self._wide_totals(master.MASTER_INPUTS))

    def supplier_master(self) -> DataFrame:
        return self.master_and_segments()[0]

    def master_and_segments(self) -> tuple[DataFrame, DataFrame]:
        totals_df = self._wide_totals(RATING_INPUTS)
        scores_df, segments_df = run_concurrently(
            totals_df.sparkSession,
            lambda: stage(scoring.supplier_scoring(self._ratios(totals_df)), "scores"),
            lambda: stage(
                segmentation.supplier_segmentation(totals_df, self.settings), "segments"
            ),
        )
        return (
            master.supplier_master(totals_df, scores_df, segments_df, self.settings),
            segments_df,
        )

    def sizeable_owners(self, owner_type: str) -> DataFrame:
        """Return the monthly segment rows for `owner_type` that meet the sales threshold."""
        totals_df = self._sales_totals(self._scope(owner_type))
        segments_df = segmentation.supplier_segmentation(
            totals_df, self.settings, ["net_sales_lc"]
        )
        return analysis.sizeable_owners(segments_df, owner_type)

    def _scope(
        self, *owner_types: str, granularities: Sequence[str] = (MONTHLY,)
    ) -> Scope:
        scope = self.metrics.rated_scope
        calendar = replace(scope.calendar, granularities=tuple(granularities))
        return replace(scope, calendar=calendar, owners=owner_types)

    def _sales_totals(self, scope: Scope) -> DataFrame:
        """Stage sales and rebate totals. Other facts are skipped: they only add owners with no sales."""
        totals_df = self.metrics.score_wide(
            scope, MARGIN_TABLES, segmentation.SEGMENTATION_INPUTS
        )
        return stage(totals_df, "totals")

    def _wide_totals(self, columns: Sequence[str]) -> DataFrame:
        return self.metrics.score_wide(self.metrics.rated_scope, columns=columns)

    def _ratios(self, totals_df: DataFrame) -> DataFrame:
        params_df = stage(scoring.scoring_params(totals_df, self.settings), "params")
        growth_df = scoring.market_yoy(totals_df, self.settings)
        return scoring.supplier_ratios(totals_df, params_df, growth_df, self.settings)

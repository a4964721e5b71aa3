"""All layers of the warehouse rebuilt from one folder of landed inputs.

Each attribute is a lazy DataFrame built once per ``Layers`` object, so a
report that needs, say, the conformed matches and the stadium dimension
shares one plan for everything upstream of them. Silver is built from empty
(every run's rows at once), with teams built from the same logs, so name
resolution needs no join (see ``silver._resolve``); ``leaguehouse.plans.warehouse`` runs the same
builders incrementally over stored state.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.plans import bronze, gold, silver
from leaguehouse.session import configure, ensure_checkpoint_dir, store
from leaguehouse.sources.inputs import Inputs

# Run id stamped on the values log when it is rebuilt from the exports.
EXPORT_RUN_ID = "exports"


class Layers:
    """Lazy layers of one source folder.

    With ``materialize=True`` every table is written as Parquet to the session's
    shared checkpoint folder on first use, which cuts its lineage: jobs that
    read many tables at once (quality gates, audits) then scan the columns
    that a rule needs instead of replanning every upstream step per rule.
    """

    def __init__(self, spark: SparkSession, source_dir: str, seasons: list[int] | None = None,
                 materialize: bool = False):
        configure(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.inputs = Inputs(spark, source_dir)
        self.seasons = seasons or bronze.DEFAULT_SEASONS
        self.materialize = materialize
        if materialize:
            ensure_checkpoint_dir(spark)

    def _keep(self, df: DataFrame) -> DataFrame:
        return store(df, "layer") if self.materialize else df

    # raw logs
    @cached_property
    def raw_matches(self) -> DataFrame:
        return self._keep(bronze.raw_match_log(self.inputs.match_responses))

    @cached_property
    def raw_values(self) -> DataFrame:
        i = self.inputs
        return self._keep(bronze.raw_values_log(
            i.player_valuations, i.players, i.club_register, EXPORT_RUN_ID,
            F.lit("1970-01-01 00:00:00").cast("timestamp"), self.seasons,
        ))

    @cached_property
    def raw_stadiums(self) -> DataFrame:
        return self._keep(bronze.raw_stadium_log(self.inputs.stadium_pages, self.inputs.spelling_fixes))

    # conformed layer
    @cached_property
    def names(self) -> DataFrame:
        return self._keep(silver.team_name_sources(self.raw_matches, self.raw_values, self.raw_stadiums))

    @cached_property
    def silver_seasons(self) -> DataFrame:
        return self._keep(silver.build_seasons(None, self.raw_matches, self.raw_values))

    @cached_property
    def silver_teams(self) -> DataFrame:
        return self._keep(silver.build_teams(None, self.names))

    @cached_property
    def silver_name_xref(self) -> DataFrame:
        return self._keep(silver.build_name_xref(None, self.names))

    @cached_property
    def silver_market_values(self) -> DataFrame:
        return self._keep(silver.build_market_values(None, self.raw_values, None))

    @cached_property
    def silver_stadium_history(self) -> DataFrame:
        return self._keep(silver.build_stadium_history(None, self.raw_stadiums, None))

    @cached_property
    def silver_matches_full(self) -> DataFrame:
        """Conformed matches with the kept version's matchday."""
        return self._keep(silver.build_matches(None, self.raw_matches, None))

    @cached_property
    def silver_matches(self) -> DataFrame:
        return self.silver_matches_full.select(*silver.SILVER_MATCH_COLUMNS)

    # star schema
    @cached_property
    def dim_team(self) -> DataFrame:
        return self._keep(gold.dim_team_of(self.silver_teams))

    @cached_property
    def dim_season(self) -> DataFrame:
        return self._keep(gold.dim_season_of(self.silver_seasons))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._keep(gold.dim_date_of(self.silver_matches))

    @cached_property
    def dim_stadium(self) -> DataFrame:
        return self._keep(gold.dim_stadium_of(self.silver_stadium_history, self.silver_teams))

    @cached_property
    def fct_match(self) -> DataFrame:
        """The match fact on natural keys; the warehouse run adds the surrogate ones."""
        history = self.silver_stadium_history
        return self._keep(gold.fct_match_of(self.silver_matches, history).select(*gold.FCT_MATCH_COLUMNS))

    @cached_property
    def fct_team_season(self) -> DataFrame:
        return self._keep(gold.fct_team_season_of(self.silver_matches, self.silver_market_values))
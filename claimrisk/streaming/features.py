"""Compute exact provider features from a stream of claims."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from claimrisk.functions.sql import union_all
from claimrisk.operators import tallies
from claimrisk.operators.features import build_feature_table
from claimrisk.operators.joins import skew_join
from claimrisk.operators.merges import MergeRule, latest_row
from claimrisk.operators.prepare import prepare_claims
from claimrisk.schemas import Feature, group_by_source
from claimrisk.session import run_in_parallel
from claimrisk.sources.versions import TABLE, StoredTable
from claimrisk.sources.workspace import temporary_tables
from claimrisk.streaming.repeats import deduplicate_stream
from claimrisk.streaming.sinks import apply_batches


class StreamingFeatureTable:
    """A stored feature table with one row per listed provider, updated incrementally from a stream of raw claims.

    The state store tracks the claim and patient IDs seen for each provider, and each micro-batch looks up only its own
    keys. The batch's increments are stored as partial aggregates, which take a few rows per provider regardless of
    claim volume. Features for the affected providers are computed from those aggregates, transformed by ``publish``
    and upserted. Historical claims and IDs are never rescanned.

    Each write is a load named after its batch, so an interrupted batch resumes with its uncommitted writes.
    """

    def __init__(
        self,
        folder: str,
        providers: DataFrame,
        features: Sequence[Feature],
        beneficiaries: DataFrame | None = None,
        publish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = providers.sparkSession
        self._folder = folder
        self._providers = providers
        self._features = features
        self._people = (
            None
            if beneficiaries is None
            else tallies.build_beneficiary_partials(beneficiaries)
        )
        self._publish = publish
        self._tallies = {
            name: StoredTable(self._spark, f"{folder}/tallies/{name}", tallies.add_up)
            for name in (*group_by_source(features), tallies.VOTES)
        }
        self.table = StoredTable(
            self._spark, f"{folder}/{TABLE}", MergeRule(latest_row, ["Provider"])
        )

    def catch_up(self, claims: DataFrame) -> DataFrame:
        """Process the claims that have arrived since the last call and return the updated feature table."""
        prepared_claims = prepare_claims(claims)
        new_ids = deduplicate_stream(
            tallies.extract_id_occurrences(prepared_claims, self._features)
        )
        apply_batches(union_all([prepared_claims, new_ids]), self._apply, self._folder)
        return self.table.read()

    def _apply(self, batch_name: str, batch_df: DataFrame) -> None:
        with temporary_tables(self._spark) as stage_temp:
            staged_df = stage_temp(batch_df)
            claims = staged_df.filter("measure IS NULL")
            new_ids = staged_df.filter("measure IS NOT NULL")
            deltas = tallies.build_incremental_partials(
                claims, new_ids, self._people, self._features
            )
            writes = [
                partial(self._tallies[name].apply, batch_name, tallies.add_up(df))
                for name, df in deltas.items()
            ]
            run_in_parallel(self._spark, writes)

            # The initial load includes all providers so that those without claims also get a row.
            affected_providers = (
                stage_temp(claims.select("Provider").distinct())
                if self.table.loads()
                else None
            )

            def filter_affected(df: DataFrame) -> DataFrame:
                return (
                    df
                    if affected_providers is None
                    else skew_join(df, affected_providers, ["Provider"], "left_semi")
                )

            stored_partials = {
                name: filter_affected(self._tallies[name].read_unmerged())
                for name in deltas
            }
            aggregates = tallies.finalize_aggregates(stored_partials, self._features)
            self.table.apply(
                batch_name,
                self._publish(
                    build_feature_table(
                        filter_affected(self._providers), aggregates, self._features
                    )
                ),
            )

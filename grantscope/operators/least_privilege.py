"""Propose least-privilege identity policies based on the actions their owners actually use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import json_values as js
from grantscope.operators.actions import (
    BLOCK_KEY,
    match_actions,
    decode_action_mask,
    with_block_action_names,
)
from grantscope.operators.statements import (
    OWNER_KEY,
    STATEMENT_KEY,
    allow_statements,
    statement_list,
)
from grantscope.primitives.joins import join_skewed
from grantscope.primitives.planning import large


def statement_proposals(
    statements: DataFrame,
    called_masks: DataFrame,
    principals: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return the actions to keep and a ``proposal`` for each ``Allow`` statement of the audited ``principals``.

    An action is kept if the statement matches it and it is set in the owner's ``called_masks``, so a
    proposal never grants new permissions. A statement with unsupported elements gets ``REVIEW``;
    the others get ``REMOVE``, ``KEEP`` or ``NARROW``.
    """
    statement_columns = [*STATEMENT_KEY, *OWNER_KEY, "unsupported"]
    matched_masks = (
        match_actions(allow_statements(statements, "identity"), catalog, "left")
        .groupBy(*statement_columns, *BLOCK_KEY)
        .agg(F.bit_or("bit").alias("matched"))
    )
    joined_masks = join_skewed(
        matched_masks,
        called_masks.withColumnRenamed("entity_arn", "owner_arn"),
        [*OWNER_KEY, *BLOCK_KEY],
        "left",
    )
    used_actions = F.transform(
        decode_action_mask("matched & called"),
        lambda name: F.concat("service_namespace", F.lit(":"), name),
    )
    proposal = (
        F.when(F.col("unsupported"), "REVIEW")
        .when(F.array_size("kept_actions") == 0, "REMOVE")
        .when(F.array_size("kept_actions") == F.col("matched_count"), "KEEP")
        .otherwise("NARROW")
    )
    proposals = (
        with_block_action_names(joined_masks, catalog)
        .groupBy(*statement_columns)
        .agg(
            F.zeroifnull(F.sum(F.bit_count("matched"))).alias("matched_count"),
            F.sort_array(F.flatten(F.collect_list(used_actions))).alias("kept_actions"),
        )
    )
    return join_skewed(
        proposals,
        principals.withColumnRenamed("entity_arn", "owner_arn"),
        OWNER_KEY,
        "left_semi",
    ).select(
        *STATEMENT_KEY,
        *OWNER_KEY,
        "matched_count",
        "kept_actions",
        proposal.alias("proposal"),
    )


def proposed_documents(proposals: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the updated JSON text of each policy changed by the proposals.

    The ``Action`` of ``NARROW`` statements is rewritten and ``REMOVE`` statements are dropped; all
    other values are preserved. A policy left with a ``statement_count`` of 0 can be detached.
    """
    edits = (
        proposals.where("proposal IN ('NARROW', 'REMOVE')")
        .groupBy("policy_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("statement_no", "kept_actions"))
            ).alias("edits")
        )
    )

    def apply_edit(statement: Column, statement_no: Column) -> Column:
        kept_actions = F.try_element_at("edits", statement_no)
        narrowed_statement = _replace_json_field(
            statement, "Action", F.to_variant_object(kept_actions)
        )
        return F.when(kept_actions.isNull(), statement).when(
            F.array_size(kept_actions) > 0, narrowed_statement
        )

    updated_document = _replace_json_field(
        F.col("document"), "Statement", F.to_variant_object("remaining")
    )
    return (
        js.with_parsed_json(policies.join(large(edits), "policy_id"), "policy_text")
        .withColumn(
            "remaining",
            F.array_compact(F.transform(statement_list("document"), apply_edit)),
        )
        .select(
            "policy_id",
            *OWNER_KEY,
            "policy_name",
            F.array_size("remaining").alias("statement_count"),
            F.to_json(updated_document).alias("proposed_text"),
        )
    )


def _replace_json_field(json_object: Column, key: str, value: Column) -> Column:
    fields = js.map_at(json_object)
    return F.to_variant_object(
        F.transform_values(fields, lambda k, v: F.when(k == key, value).otherwise(v))
    )

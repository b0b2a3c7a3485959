"""Jobs that answer the lookup service's logged questions as JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators import responses
from balancete.plans.inputs import Inputs
from balancete.plans.storage import Warehouse


def _written(wh: Warehouse, answers: DataFrame) -> DataFrame:
    """Store the answers, also as one JSON document a line."""
    saved = wh.save(answers, "respostas")
    saved.write.option("ignoreNullFields", "false").json(wh.path("respostas_json"))
    return saved


def list_response_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response document for every valid operator-list request, empty answers included."""
    inputs = Inputs(spark, data_dir)
    answers = responses.list_responses(inputs.tables.api_requests, inputs.dimension(True), inputs.registry_rows)
    return _written(Warehouse(spark, "list_response_documents"), answers)


def operator_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details and quarterly expense history for every typed identifier, unknown ones included."""
    inputs = Inputs(spark, data_dir)
    answers = responses.detail_responses(
        inputs.tables.api_requests, inputs.dimension(True), inputs.registry_rows, inputs.consolidated()
    )
    return _written(Warehouse(spark, "operator_detail_responses"), answers)


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search texts without a match, with the operators that a more tolerant search would find."""
    inputs = Inputs(spark, data_dir)
    return responses.unanswered_searches(inputs.tables.api_requests, inputs.dimension(True), inputs.registry_rows)

"""Resolve and load the active model for the scoring jobs.

Retraining saves each candidate in a versioned subfolder of the model folder. The latest promoted
version is active, falling back to the folder's base model. Saved models are never overwritten.
"""

from pyspark.sql import SparkSession

from ledgersift.models import logistic
from ledgersift.models.config import CONFIG_FILE, read_config
from ledgersift.models.forest import Forest
from ledgersift.models.scoring import Model
from ledgersift.sources import storage


def init_serving_folder(spark: SparkSession, folder: str, model_path: str) -> None:
    """Create a serving folder that points to a model in a separate, read-only location."""
    with storage.StagingDirectory(spark, folder) as staging:
        pointer = {"model": storage.qualify_path(spark, model_path)}
        storage.write_json(spark, f"{staging.path}/{CONFIG_FILE}", pointer)
        staging.publish()


def get_active_model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest promoted version, or of the base model if there is none."""
    for version in reversed(storage.list_versions(spark, folder)):
        candidate_path = f"{folder}/{storage.version_name(version)}"
        if read_config(spark, candidate_path).get("promoted"):
            return candidate_path
    return read_config(spark, folder).get("model", folder)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the active model, either a random forest or a logistic regression."""
    path = get_active_model_path(spark, folder)
    is_logistic = storage.exists(spark, f"{path}/{logistic.TERMS_TABLE}")
    return (
        logistic.LogisticModel.load(spark, path) if is_logistic else Forest(spark, path)
    )


def load_forest(spark: SparkSession, folder: str) -> Forest:
    """Load the active model as a ``Forest``, for jobs that inspect its trees."""
    return Forest(spark, get_active_model_path(spark, folder))

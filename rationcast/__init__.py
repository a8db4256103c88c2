"""Monthly grain demand forecasts and reconciled supply reports on Apache Spark."""

from rationcast.models import Boosting, Forest, Ridge, load_model, save_model
from rationcast.plans.forecaster import Forecaster, forecast_with
from rationcast.plans.ingest import open_data_folder
from rationcast.session import build_session
from rationcast.sources.tables import Inputs

__all__ = [
    "Boosting",
    "Forecaster",
    "Forest",
    "Inputs",
    "Ridge",
    "build_session",
    "forecast_with",
    "load_model",
    "open_data_folder",
    "save_model",
]

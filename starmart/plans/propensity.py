"""Conversion propensity: learn the chance that a contact converts from what is
known before the call, with a Spark ML pipeline trained on the cluster.

Call length (and anything derived from it) is only known after the call and is
left out. Categorical attributes are indexed and one-hot encoded, numbers are
used as they are with missing values imputed, and a logistic regression gives
the probability of conversion.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("grupo_etario", "trabajo", "estado_civil", "nivel_educativo", "tiene_credito_default",
               "tiene_hipoteca", "tiene_prestamo_personal", "tipo_contacto", "dia_semana",
               "resultado_campana_anterior", "trimestre")
NUMERIC = ("edad", "numero_mes", "tasa_var_empleo", "indice_precios_consumidor", "indice_confianza_consumidor",
           "tasa_euribor_3m", "numero_empleados", "campana_actual_contactos", "contactos_previos",
           "es_cliente_nuevo", "dias_ultimo_contacto")
LABEL = "es_conversion"
ROWS_PER_TASK = 250_000  # that training keeps, and reads again in every iteration: some 70 MB


def features(view: DataFrame) -> DataFrame:
    """Pre-call features of the campaign view, numbers as doubles."""
    return view.select("contacto_id", F.col(LABEL).cast("double").alias("label"),
                       *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
                       *[F.col(c).cast("double").alias(c) for c in NUMERIC])


def propensity_pipeline() -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    num = [f"{c}_num" for c in NUMERIC]
    stages = [StringIndexer(inputCols=list(CATEGORICAL), outputCols=idx, handleInvalid="keep"),
              OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
              Imputer(inputCols=list(NUMERIC), outputCols=num, strategy="median"),
              VectorAssembler(inputCols=vec + num, outputCol="features", handleInvalid="keep"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001,
                                 standardization=True)]
    return Pipeline(stages=stages)


def dealt(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in partitions of about ``rows_per_task``; if one holds them all, they stay as they are."""
    parts = -(-rows.count() // rows_per_task)
    return rows.repartition(parts, "contacto_id") if parts > 1 else rows


def train(view: DataFrame) -> PipelineModel:
    return propensity_pipeline().fit(dealt(features(view)))


def score(model: PipelineModel, view: DataFrame) -> DataFrame:
    """contacto_id and propensity (probability of conversion) of every row of ``view``."""
    scored = model.transform(features(view))
    return scored.select("contacto_id", vector_to_array("probability")[1].alias("propensity"))


def save_model(model: PipelineModel, path: str) -> None:
    """Keep the fitted pipeline (encoders, imputer and regression) for later deliveries."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def held_out(view: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows): every ``folds``-th contact number is held out."""
    hold = (F.col("contacto_id") % folds) == 0
    return view.where(~hold), view.where(hold)

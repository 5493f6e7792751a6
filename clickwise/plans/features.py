"""Queries that fit encoders on labelled impressions and apply them to a new day's ad requests."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from clickwise.encoding.capping import CardinalityCap
from clickwise.encoding.feature_sets import IndexedFeatures, MixedFeatures
from clickwise.encoding.indexing import CategoryIndexer
from clickwise.encoding.one_hot import InfrequentOneHot
from clickwise.encoding.scaling import StdDevScaler
from clickwise.encoding.slots import NumericSlot
from clickwise.encoding.target import TargetEncoder
from clickwise.encoding.vectors import (
    FEATURES,
    assemble,
    vector_to_columns,
    explode_vector,
)
from clickwise.encoding.vocabulary import compute_coverage
from clickwise.execution import checkpoint_frame, new_run_dir
from clickwise.functions.calendar import add_time_features
from clickwise.jobs.common import report
from clickwise.operators.columns import (
    select_indexed_rows,
    filter_labelled,
    select_mixed_rows,
)
from clickwise.operators.sampling import assign_stratified_folds
from clickwise.schema import ROLES
from clickwise.sources.tables import load, load_tables, write_parquet

DEVICE_COLUMNS = ("device_id", "device_ip", "device_model")


def _load_impressions_and_requests(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        add_time_features(df)
        for df in load_tables(spark, data_dir, "impressions", "ad_requests")
    ]


def cap_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap high-cardinality indexed columns at their 100 most frequent values, mapping the rest to OTHER.

    Saves the fitted vocabulary for use on new data, and reports the distinct counts before and after capping.
    """
    impressions_df = add_time_features(load(spark, data_dir, "impressions"))
    output_dir = new_run_dir(spark, "cap")
    cap = CardinalityCap(ROLES.indexed).fit(impressions_df)
    cap.save(f"{output_dir}/model")
    report(spark, output_dir, cardinalities=cap.cardinalities())
    return cap.transform(impressions_df).select("id", *ROLES.indexed)


def capped_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each indexed column's cardinality before and after capping, and the rows mapped to OTHER."""
    cap = CardinalityCap(ROLES.indexed).fit(
        add_time_features(load(spark, data_dir, "impressions"))
    )
    return cap.effects(spark)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many request values are in each column's top-100 training vocabulary, mapped to OTHER or unseen."""
    return compute_coverage(
        *_load_impressions_and_requests(spark, data_dir), ROLES.indexed
    )


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each request's categorical columns, with 0 for the most frequent training value."""
    impressions_df, requests_df = _load_impressions_and_requests(spark, data_dir)
    indexed_df = (
        CategoryIndexer(ROLES.indexed).fit(impressions_df).transform(requests_df)
    )
    return indexed_df.select("id", *(f"{name}_idx" for name in ROLES.indexed))


def one_hot_infrequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each request's one-hot vector to Parquet and return its active indicator for each column."""
    impressions_df, requests_df = _load_impressions_and_requests(spark, data_dir)
    categorical_cols = ROLES.target_encoded + ROLES.one_hot
    encoder = InfrequentOneHot(categorical_cols).fit(impressions_df)
    vectors_df = encoder.transform(
        requests_df.select("id", *categorical_cols).distinct()
    )
    return encoder.chosen_slots(
        write_parquet(vectors_df, new_run_dir(spark, "one-hot-vectors")), keep=["id"]
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's high-cardinality anonymized columns as smoothed training click-through rates."""
    impressions_df, requests_df = load_tables(
        spark, data_dir, "impressions", "ad_requests"
    )
    encoded_df = (
        TargetEncoder(ROLES.target_encoded).fit(impressions_df).transform(requests_df)
    )
    return encoded_df.select("id", *(f"{name}_enc" for name in ROLES.target_encoded))


def target_encode_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's device ID, IP and model as smoothed click-through rates, with training row counts."""
    impressions_df, requests_df = load_tables(
        spark, data_dir, "impressions", "ad_requests"
    )
    encoded_df = (
        TargetEncoder(DEVICE_COLUMNS).fit(impressions_df).transform(requests_df)
    )
    return encoded_df.select(
        "id",
        *(f"{name}_{suffix}" for suffix in ("enc", "rows") for name in DEVICE_COLUMNS),
    )


def target_encode_cross_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold target encodings for the training rows using five folds."""
    labelled_df = filter_labelled(load(spark, data_dir, "impressions")).select(
        "id", "click", *ROLES.target_encoded
    )
    folds_df = assign_stratified_folds(
        checkpoint_frame(labelled_df.distinct()), folds=5, distinct_keys=True
    )
    encoder = (
        TargetEncoder(ROLES.target_encoded, fold="fold", folds=5)
        .fit(folds_df)
        .cross_fitted()
    )
    return encoder.transform(folds_df).select(
        "id", "click", "fold", *(f"{name}_enc" for name in ROLES.target_encoded)
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each request's numeric features by the training standard deviation, in sample and population variants."""
    impressions_df, requests_df = _load_impressions_and_requests(spark, data_dir)
    scaler = StdDevScaler(ROLES.numeric).fit(impressions_df)
    return scaler.both_conventions(
        requests_df.select("id", *ROLES.numeric).distinct(), keep=["id"]
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each request's category indices and numeric features into an array, with slot names in its metadata."""
    impressions_df, requests_df = _load_impressions_and_requests(spark, data_dir)
    inputs_df = requests_df.select("id", *ROLES.indexed, *ROLES.numeric).distinct()
    layout = [NumericSlot(name, f"{name}_idx") for name in ROLES.indexed] + [
        NumericSlot(name, name) for name in ROLES.numeric
    ]
    vectors_df = assemble(
        CategoryIndexer(ROLES.indexed).fit(impressions_df).transform(inputs_df), layout
    )
    return vectors_df.select(
        "id",
        vector_to_array(FEATURES).alias(
            FEATURES, metadata=vectors_df.schema[FEATURES].metadata
        ),
    )


def indexed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capped, indexed and scaled features of the training rows and requests, one column per slot."""
    impressions_df, requests_df = (
        select_indexed_rows(df, distinct=False)
        for df in load_tables(spark, data_dir, "impressions", "ad_requests")
    )
    encoder = IndexedFeatures().fit(impressions_df)
    encoder.save(new_run_dir(spark, "indexed-encoder"))
    combined_df = impressions_df.selectExpr("'train' AS split", "*").unionByName(
        requests_df.selectExpr("'new' AS split", "DOUBLE(NULL) AS click", "*")
    )
    return vector_to_columns(
        encoder.transform(combined_df), keep=["split", "id", "click"]
    )


def mixed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each complete request's mixed feature vector into its non-zero entries and their feature names."""
    impressions_df, requests_df = load_tables(
        spark, data_dir, "impressions", "ad_requests"
    )
    encoder = MixedFeatures().fit(select_mixed_rows(impressions_df, distinct=False))
    encoder.save(new_run_dir(spark, "mixed-encoder"))
    return explode_vector(
        encoder.transform(select_mixed_rows(requests_df)), keep=["id"]
    )

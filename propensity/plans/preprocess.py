"""Preprocessing jobs: feature matrices, fitted state and principal components.

The training run fits the target encodings, the min-max bounds and the principal axes and saves
them under ``<run>/state``; a scoring run only reads them. Fitted state is written before it is
used, so a scoring run started later (or after a failure) sees exactly what training saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensity import config
from propensity.operators import features as feat
from propensity.operators.pca import PcaFit, explained_variance_table, pca_fit, pca_project
from propensity.plans.run import SCORING, TRAINING, PropensityRun
from propensity.sources.storage import write_and_reload_csv, write_and_reload_parquet, write_once

AS_OF = config.DEFAULT_AS_OF
LABEL = config.LABEL


class MissingStateError(FileNotFoundError):
    """Raised when a scoring run finds no state saved by a completed training run."""


def _state_dir(variant: str) -> str:
    return "state" if variant == "54" else f"state_{variant}"


def _logged_columns(variant: str) -> list[str]:
    cats = config.PAGE_CATEGORIES if variant == "60" else config.modelled_categories()
    return config.measure_columns(cats)


def encode_training_rows(run: PropensityRun, variant: str = "54", wide: DataFrame | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """Training rows before scaling, and the encodings, which are saved as new state of the run.

    Steps: zero-fill, category strings, target encodings fitted on every wide row, ``ln(1 + x)``
    on the behaviour measures.
    """
    wide = run.write_wide(TRAINING) if wide is None else wide
    measures = config.measure_columns()
    prepared = feat.prepare_rows(wide, measures, _logged_columns(variant), LABEL)
    state = run.new_state(_state_dir(variant))
    encodings = write_once(feat.target_encoding_fit(prepared), f"{state}/encodings", ["feature"])
    encoded = feat.target_encoding_apply(prepared, encodings)
    features = config.feature_columns(all_categories=variant == "60")
    encoded = write_and_reload_parquet(
        encoded.select("member_id", *features, LABEL), run.path(TRAINING, f"encoded_{variant}"))
    return encoded, encodings


def fit_training_matrix(run: PropensityRun, variant: str = "54", wide: DataFrame | None = None
                        ) -> DataFrame:
    """Training matrix of ``variant`` ("54" or "60" features); saves encodings and bounds.

    The rows of :func:`encode_training_rows`, scaled by their own minima and maxima, written as Parquet
    and CSV and returned read back.
    """
    encoded, _ = encode_training_rows(run, variant, wide)
    state, features = run.state(_state_dir(variant), "encodings"), config.feature_columns(variant == "60")
    bounds = write_once(feat.minmax_fit(encoded, features), f"{state}/bounds")
    run.publish_state(_state_dir(variant), "bounds")
    b = feat.bounds_dict(bounds)
    scaled = encoded.select("member_id", *[feat.minmax_expr(c, *b[c]).alias(c) for c in features],
                            LABEL)
    return write_and_reload_csv(scaled, run.path(TRAINING, f"matrix_{variant}"))


def load_state(run: PropensityRun, variant: str = "54", with_projection: bool = False):
    """Saved encodings and bounds (and projection) of one training run; fails when any is missing.

    All parts come from the same run, the latest that saved them all.
    """
    parts = ["encodings", "bounds"] + (["projection"] if with_projection else [])
    state = run.state(_state_dir(variant), parts[-1])
    for part in parts:
        if not run.has(f"{state}/{part}"):
            raise MissingStateError(f"no saved {part} under {state}; run the training preprocessing first")
    read = run.spark.read.parquet
    return (read(f"{state}/encodings"), feat.bounds_dict(read(f"{state}/bounds")),
            read(f"{state}/projection") if with_projection else None)


def ensure_state(run: PropensityRun, with_projection: bool = False) -> None:
    """Run the training preprocessing if its saved state is absent or incomplete."""
    try:
        load_state(run, "54", with_projection)
    except MissingStateError:
        matrix = fit_training_matrix(run, "54")
        if with_projection:
            fit_projection(run, matrix)


def scoring_rows(run: PropensityRun, encodings: DataFrame, wide: DataFrame | None = None,
                 variant: str = "54", label: str | None = None, unseen: str = "drop") -> DataFrame:
    """Scoring wide rows with category strings looked up in the saved encodings (unscaled)."""
    wide = run.write_wide(SCORING) if wide is None else wide
    prepared = feat.prepare_rows(wide, config.measure_columns(), _logged_columns(variant), label)
    return feat.target_encoding_apply(prepared, encodings, unseen=unseen)


def apply_scoring_matrix(run: PropensityRun, variant: str = "54", wide: DataFrame | None = None,
                         out_name: str = "matrix_54", label: str | None = None) -> DataFrame:
    """Scoring matrix from saved state only: encodings looked up, bounds applied, never refitted.

    Values are not clipped, so they may leave [0, 1]. ``label`` names a column of ``wide`` to keep.
    """
    enc, bounds, _ = load_state(run, variant)
    rows = scoring_rows(run, enc, wide, variant, label)
    features = config.feature_columns(all_categories=variant == "60")
    scaled = rows.select("member_id", *[feat.minmax_expr(c, *bounds[c]).alias(c)
                                        for c in features], *([label] if label else []))
    return write_and_reload_csv(scaled, run.path(SCORING, out_name))


def fit_projection(run: PropensityRun, matrix: DataFrame, k: int = config.PCA_COMPONENTS,
                   variant: str = "54") -> PcaFit:
    """Fit the principal axes on the training matrix and save means and loadings."""
    features = config.feature_columns(all_categories=variant == "60")
    fit = pca_fit(matrix, features, k)
    write_once(fit.table(run.spark), f"{run.state(_state_dir(variant), 'bounds')}/projection")
    run.publish_state(_state_dir(variant), "projection")
    return fit


def load_projection(run: PropensityRun, variant: str = "54") -> PcaFit:
    _, _, proj = load_state(run, variant, with_projection=True)
    return PcaFit.from_table(proj, config.feature_columns(all_categories=variant == "60"))


# --- jobs --------------------------------------------------------------------------------------

def training_feature_matrix(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                            out_dir: str | None = None) -> DataFrame:
    """54 scaled features and the label per training wide row; saves encodings and bounds."""
    return fit_training_matrix(PropensityRun(spark, source_dir, as_of, out_dir), "54")


def training_feature_matrix_60(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                               out_dir: str | None = None) -> DataFrame:
    """The 60-feature variant: all 18 categories' measures plus the encodings in a struct."""
    m = fit_training_matrix(PropensityRun(spark, source_dir, as_of, out_dir), "60")
    enc = F.struct(*[F.col(c) for c in config.encoded_columns()]).alias("encodings")
    return m.select("member_id", *config.measure_columns(), enc, LABEL)


def target_encoding_fit(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """The fitted (feature, category, encoded) table the training run saves."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    fit_training_matrix(run, "54")
    return load_state(run)[0].select("feature", "category", "encoded")


def feature_bounds(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                   out_dir: str | None = None) -> DataFrame:
    """The fitted (feature, min, max) of the 54 training features."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    fit_training_matrix(run, "54")
    return spark.read.parquet(f"{run.state('state', 'bounds')}/bounds")


def scoring_feature_matrix(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Scoring matrix built with the state of a training run over the same snapshot and date.

    Scoring reads only the saved files; the training preprocessing runs first if there are none.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    ensure_state(run)
    return apply_scoring_matrix(run, "54")


def target_encoding_apply(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Saved training encodings looked up for each scoring row; unseen categories drop the row."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    ensure_state(run)
    enc, _, _ = load_state(run, "54")
    return scoring_rows(run, enc).select("member_id", *config.encoded_columns())


def pca_axes(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
             out_dir: str | None = None) -> DataFrame:
    """Means and 20 loadings per feature of the training projection, saved as state."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    fit_projection(run, fit_training_matrix(run, "54"))
    return load_state(run, with_projection=True)[2]


def pca_explained_variance(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           out_dir: str | None = None) -> DataFrame:
    """Cumulative explained-variance share of the first 0 to 20 components."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    fit = fit_projection(run, fit_training_matrix(run, "54"))
    return explained_variance_table(spark, fit)


def training_components(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Training matrix projected on its 20 axes, written as Parquet and CSV."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    matrix = fit_training_matrix(run, "54")
    fit = fit_projection(run, matrix)
    return write_and_reload_csv(pca_project(matrix, fit, keep_tail=(LABEL,)),
                                run.path(TRAINING, "components"))


def scoring_components(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """Scoring matrix projected with the saved training projection, written as Parquet and CSV."""
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    ensure_state(run, with_projection=True)
    matrix = apply_scoring_matrix(run, "54")
    return write_and_reload_csv(pca_project(matrix, load_projection(run)),
                                run.path(SCORING, "components"))


def scoring_from_saved_state(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                             out_dir: str | None = None) -> DataFrame:
    """Restartable scoring: rebuild the scoring matrix and components from saved state alone.

    Reads the encodings, bounds and projection of a completed training run and fails with
    :class:`MissingStateError` rather than refitting when any is missing. The outputs
    take the place of earlier ones under their names.
    """
    run = PropensityRun(spark, source_dir, as_of, out_dir)
    fit = load_projection(run)
    matrix = apply_scoring_matrix(run, "54", out_name="restart_matrix_54")
    write_and_reload_csv(pca_project(matrix, fit), run.path(SCORING, "restart_components"))
    return matrix


def _full_rank_components(run: PropensityRun) -> tuple[PcaFit, DataFrame]:
    """All 60 components of the 60-feature training matrix as the array ``pc``."""
    matrix = fit_training_matrix(run, "60")
    features = config.feature_columns(all_categories=True)
    fit = pca_fit(matrix, features, len(features))
    return fit, write_and_reload_parquet(pca_project(matrix, fit, keep_tail=(LABEL,), as_array="pc"),
                                         run.path(TRAINING, "components_60"))


def training_components_60(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                           out_dir: str | None = None, min_variance_share: float = 1e-12) -> DataFrame:
    """All 60 principal components of the 60-feature training matrix, on their own scale.

    A component whose variance share is below ``min_variance_share`` is 0.0.
    """
    fit, comps = _full_rank_components(PropensityRun(spark, source_dir, as_of, out_dir))
    kept = F.array(*[F.lit(bool(r >= min_variance_share)) for r in fit.ratios])
    pc = F.zip_with("pc", kept, lambda v, keep: F.when(keep, v).otherwise(F.lit(0.0)))
    return comps.select("member_id", pc.alias("pc"), LABEL)


def pca_rescaled_components(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                            out_dir: str | None = None, min_variance_share: float = 1e-12
                            ) -> DataFrame:
    """All 60 principal components of the 60-feature matrix, each min-max scaled over the rows.

    A component whose variance share is below ``min_variance_share`` is 0.0.
    """
    fit, comps = _full_rank_components(PropensityRun(spark, source_dir, as_of, out_dir))
    row = comps.select(F.posexplode("pc").alias("j", "v")).groupBy("j").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    lo = [0.0] * fit.k
    hi = [0.0] * fit.k
    for r in row:
        lo[r["j"]], hi[r["j"]] = r["lo"], r["hi"]
    keep = [bool(fit.ratios[j] >= min_variance_share) and hi[j] > lo[j] for j in range(fit.k)]
    lo_arr = F.array(*[F.lit(float(v)) for v in lo])
    span_arr = F.array(*[F.lit(float(hi[j] - lo[j]) if keep[j] else 0.0) for j in range(fit.k)])
    scaled = F.transform(F.arrays_zip(F.col("pc").alias("v"), lo_arr.alias("lo"), span_arr.alias("s")),
                         lambda e: F.when(e["s"] > 0, (e["v"] - e["lo"]) / e["s"]).otherwise(F.lit(0.0)))
    return comps.select("member_id", scaled.alias("pc"), LABEL)

"""Forecasting models trained on earlier seasons, with the latest season held out for evaluation."""

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hooplake.functions.casts import clip, positive_or_null
from hooplake.models.features import (
    earlier_days,
    hold_out_latest_season,
    shrunk_mean,
    with_features,
)
from hooplake.operators.joins import lookup_join
from hooplake.operators.shapes import create_literal_df
from hooplake.plans.current import (
    CurrentSnapshot,
    explode_home_away,
    dated_appearances,
    decided_games,
)
from hooplake.sources.scratch import materialize

RIDGE_PENALTY = 0.01

MAX_MARGIN = 40
# Team form is the mean margin over all earlier game days and over the last 25, smoothed with a prior of 10 tied games.
FORM_HORIZONS = (None, 25)
FORM_PRIOR_GAMES = 10
# Pseudo-observations added to the training set, as (form difference, win rate, number of games).
# They let the regression fit however short the history is, and real results soon outweigh them.
PRIOR_RESULTS = [(5.0, 0.7, 15.0), (-5.0, 0.3, 15.0)]

SATURDAY = 5
# Maps each attendance factor's columns to its prior weight: the game count at which its effect is shrunk by half.
ATTENDANCE_FACTORS = {
    ("kind", "is_weekend"): 5,
    ("hometeamid",): 0.5,
    ("hometeamid", "known_season"): 15,
}

MAX_POINTS = 60
# Lookbacks in game days. Each recent average shrinks toward the career mean, which shrinks toward the global mean.
RECENT_AVERAGES = {"last_25": 25, "last_5": 5}
CAREER_PRIOR_GAMES = 1
RECENT_PRIOR_GAMES = 2


def _smoothed_trailing_mean(
    value_col: str,
    key_col: str,
    lookback: int | None,
    prior: Column | float,
    prior_games: int,
) -> Column:
    """Return the smoothed per-game mean of a daily total over the previous ``lookback`` game days (all if None)."""
    window = earlier_days(key_col, lookback)
    return shrunk_mean(
        F.sum(value_col).over(window), F.sum("games").over(window), prior, prior_games
    )


def predict_home_win_probabilities(
    games: DataFrame, max_margin: int = MAX_MARGIN
) -> DataFrame:
    """Predict the home win probability for each decided game of the latest season, using only earlier dates.

    Fits a logistic regression on the differences between the teams' long-term and recent average margins.
    Margins are clipped to +/- ``max_margin`` so that one mistyped score cannot outweigh a season.
    """
    results = hold_out_latest_season(decided_games(games))
    margin = clip(F.col("margin"), -max_margin, max_margin)
    trailing_means = [
        _smoothed_trailing_mean("margin", "teamid", lookback, 0.0, FORM_PRIOR_GAMES)
        for lookback in FORM_HORIZONS
    ]
    team_form = (
        explode_home_away(results)
        .groupBy("teamid", "game_date")
        .agg(F.count("*").alias("games"), F.sum(margin).alias("margin"))
        .select("teamid", "game_date", F.array(*trailing_means).alias("form"))
    )
    for side in ("home", "away"):
        side_form = team_form.withColumnsRenamed(
            {"teamid": f"{side}teamid", "form": f"{side}_form"}
        )
        # Force a sort-merge join: Spark underestimates this table (a row per team and game day) and would broadcast it.
        results = lookup_join(
            results, side_form.hint("merge"), [f"{side}teamid", "game_date"]
        )
    home_won = F.col("homescore") > F.col("awayscore")
    examples = with_features(
        materialize(
            results.withColumns(
                {"home_won": home_won, "label": home_won.cast("double")}
            )
        ),
        [
            F.col("home_form")[horizon] - F.col("away_form")[horizon]
            for horizon in range(len(FORM_HORIZONS))
        ],
    )
    pseudo_observations = create_literal_df(
        games.sparkSession, PRIOR_RESULTS, "lead double, label double, games double"
    )
    train_df = with_features(pseudo_observations, ["lead"] * len(FORM_HORIZONS)).drop(
        "lead"
    )
    train_df = train_df.unionByName(
        examples.filter("NOT held_out").selectExpr("features", "label", "1D AS games")
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, weightCol="games"
    )
    predictions = regression.fit(train_df).transform(examples.filter("held_out"))
    return predictions.select(
        "gameid",
        "game_date",
        "home_won",
        F.col("prediction").alias("home_win_probability"),
    )


def estimate_attendance(games: DataFrame) -> DataFrame:
    """Estimate attendance for the latest season's games and for earlier games without a valid value.

    The estimate is a baseline attendance multiplied by three factors: game type and weekend, home team,
    and home team by season. Each factor is fitted in log space to the residuals of the previous ones.
    The held-out latest season reuses the previous season's factor.
    """
    dated_games = hold_out_latest_season(
        games.filter(F.col("game_date").isNotNull()).select(
            "gameid",
            "season",
            positive_or_null("attendance").alias("attendance"),
            "hometeamid",
            F.lower(F.trim("gametype")).alias("kind"),
            (F.weekday("game_date") >= SATURDAY).alias("is_weekend"),
        )
    )
    log_attendance = F.when(~F.col("held_out"), F.log("attendance"))
    baseline = dated_games.agg(F.zeroifnull(F.avg(log_attendance))).first()[0]
    fitted = dated_games.withColumns(
        {
            "estimate": F.lit(baseline),
            "known_season": F.col("season") - F.col("held_out").cast("int"),
        }
    )
    residual = log_attendance - F.col("estimate")
    for factor_cols, prior_games in ATTENDANCE_FACTORS.items():
        effect = shrunk_mean(F.sum(residual), F.count(residual), 0.0, prior_games)
        effects = materialize(fitted.groupBy(*factor_cols).agg(effect.alias("effect")))
        fitted = (
            lookup_join(fitted, effects, factor_cols, match_nulls=True)
            .withColumn("estimate", F.col("estimate") + F.zeroifnull("effect"))
            .drop("effect")
        )
    games_to_predict = fitted.filter(log_attendance.isNull())
    return games_to_predict.select(
        "gameid", "season", "attendance", F.exp("estimate").alias("predicted")
    )


def forecast_points(
    lines: DataFrame, games: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Forecast points for each appearance in the latest season, using only games from earlier dates.

    Fits a linear regression on the player's averages over their career and the last 25 and 5 game days,
    falling back to the career average if there is no earlier season to train on. Points are clipped to
    [0, ``max_points``] in features and labels so that one mistyped value cannot outweigh the rest.
    """
    player_games = hold_out_latest_season(
        dated_appearances(lines, games)
        .filter(F.col("points").isNotNull())
        .select("personid", "gameid", "game_date", "points", "season")
    )
    points = clip(F.col("points"), 0, max_points)
    train_count, global_mean = (
        player_games.filter("NOT held_out")
        .agg(F.count("*"), F.zeroifnull(F.avg(points)))
        .first()
    )
    recent_means = {
        name: _smoothed_trailing_mean(
            "scored", "personid", lookback, F.col("career"), RECENT_PRIOR_GAMES
        )
        for name, lookback in RECENT_AVERAGES.items()
    }
    # A player's games on the same date have identical features, so aggregate them into one weighted example.
    player_days = (
        player_games.groupBy("personid", "game_date", "held_out")
        .agg(
            F.count("*").alias("games"),
            F.sum(points).alias("scored"),
            F.avg(points).alias("label"),
        )
        .withColumn(
            "career",
            _smoothed_trailing_mean(
                "scored", "personid", None, global_mean, CAREER_PRIOR_GAMES
            ),
        )
        .withColumns(recent_means)
    )
    examples = with_features(materialize(player_days), ["career", *recent_means])
    test_df = examples.filter("held_out")
    if train_count:
        regression = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY, weightCol="games"
        )
        test_df = regression.fit(examples.filter("NOT held_out")).transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", F.col("career"))
    forecasts = test_df.select(
        "personid", "game_date", F.greatest("prediction", F.lit(0.0)).alias("predicted")
    )
    return lookup_join(
        player_games.filter("held_out"), forecasts, ["personid", "game_date"]
    ).drop("season", "held_out")


def home_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pregame home win probability for each game of the latest season.

    Each row includes the actual outcome, so the model can be evaluated directly from its output.
    """
    return predict_home_win_probabilities(CurrentSnapshot(spark, data_dir).games)


def attendance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid attendance, and predict the latest season's attendance for evaluation.

    The latest season is held out from training, so its rows show out-of-sample accuracy.
    """
    return estimate_attendance(CurrentSnapshot(spark, data_dir).games)


def points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's points in every game of the latest season from earlier games.

    Each row includes the actual points scored. A player's first game is forecast from the average across all
    players.
    """
    snapshot = CurrentSnapshot(spark, data_dir)
    return forecast_points(snapshot.lines, snapshot.games)

"""The text model learns a country from words when the words carry one (made-up messages)."""

import random

from pyspark.sql import functions as F

from geoweave.plans.inference import fit_country_model, predict_country


def test_country_model_held_out_accuracy(spark):
    rng = random.Random(2)
    # Made-up vocabulary: each country has its own marker words, plus shared noise words.
    markers = {"Kenya": ["nairobi", "ugali", "matatu"], "India": ["chai", "cricket", "monsoon"], "Ghana": ["kente", "jollof", "accra"]}
    noise = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(3000):
        country = rng.choice(sorted(markers))
        words = rng.sample(noise, 6) + [rng.choice(markers[country])]
        rng.shuffle(words)
        rows.append((i, " ".join(words), country))
    df = spark.createDataFrame(rows, "message_id long, message string, user_country string")
    train, test = df.where(F.col("message_id") % 5 != 0), df.where(F.col("message_id") % 5 == 0)
    fitted = fit_country_model(train.select("message", "user_country"))
    scored = predict_country(fitted, test)
    accuracy = scored.select(F.avg((F.col("predicted_country") == F.col("user_country")).cast("double"))).first()[0]
    assert accuracy > 0.95
    assert scored.where(F.col("confidence").isNull() | (F.col("confidence") > 1)).count() == 0


def test_country_model_no_worse_than_the_prior(spark, data_root):
    from geoweave.plans.inference import labelled_and_unlabelled

    labelled, _ = labelled_and_unlabelled(spark, f"{data_root}/sf0.01")
    split = F.abs(F.xxhash64("message_id")) % 5
    train, test = labelled.where(split != 0), labelled.where(split == 0)
    fitted = fit_country_model(train.select("message", "user_country"))
    accuracy = predict_country(fitted, test).select(F.avg((F.col("predicted_country") == F.col("user_country")).cast("double"))).first()[0]
    majority = train.groupBy("user_country").count().orderBy(F.desc("count")).first()[0]
    prior = test.select(F.avg((F.col("user_country") == majority).cast("double"))).first()[0]
    assert accuracy >= prior - 0.02

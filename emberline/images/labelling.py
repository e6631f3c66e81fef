"""Image classification and mapping of labels to broad categories."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, get, lower

from emberline.functions.columns import ColumnOrName, first_match, or_default
from emberline.functions.text import contains_any
from emberline.functions.vectors import top_labels
from emberline.images.features import NetworkLoader, from_network, from_pixels
from emberline.images.pixels import colour_histogram
from emberline.ml.classification import MAX_CLASSES, fit_classifier, logistic
from emberline.ml.features import numeric_stages
from emberline.ml.metrics import classification_metrics
from emberline.ml.splits import held_out_rows, split_random, training_rows
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.vectors.analysis import rank_classes

UNREADABLE_LABEL = "error"

# Keywords that map a label to each broad category, with categories in order of precedence.
CATEGORY_KEYWORDS = {
    "animals": (
        "dog, cat, bird, fish, snake, turtle, rabbit, hamster, bear, wolf, fox, deer, horse, elephant, lion, tiger, "
        "monkey, gorilla, penguin, eagle, owl, shark, whale, dolphin, frog, lizard, spider, bee, butterfly, ant"
    ).split(", "),
    "food": (
        "pizza, burger, sandwich, salad, soup, cake, bread, pasta, sushi, fruit, ice cream, chocolate, coffee, wine, "
        "beer, steak, chicken, rice, cheese, egg"
    ).split(", "),
    "vehicles": "car, truck, bus, motorcycle, bicycle, airplane, boat, train, helicopter, rocket, taxi".split(
        ", "
    ),
    "electronics": (
        "laptop, computer, phone, television, monitor, keyboard, mouse, camera, headphone, speaker, tablet, printer"
    ).split(", "),
    "nature": (
        "mountain, ocean, lake, river, forest, desert, beach, volcano, waterfall, sunset, sunrise, cloud, snow"
    ).split(", "),
    "people": "person, man, woman, child, baby, face, hand, group".split(", "),
    "buildings": (
        "house, building, church, castle, bridge, tower, palace, skyscraper, mosque, temple, school, hospital"
    ).split(", "),
}


def broad_category(
    label: ColumnOrName, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> Column:
    """Return the first category with a keyword that is a substring of the lowercased label, or ``other``."""
    return first_match(
        {name: contains_any(lower(label), words) for name, words in keywords.items()},
        "other",
    )


def classify_by_colour(
    images: DataFrame, key: str, k: int = 5, max_classes: int = MAX_CLASSES
) -> Study:
    """Train a colour histogram classifier on the ground-truth ``label`` and predict each image's top ``k`` labels.

    Unreadable images are retained with label ``error`` and confidence 0. Metrics are reported as ``held_out_scores``.
    """
    features = checkpoint(
        images.select(
            key, "label", from_pixels(colour_histogram, "array<float>").alias("colours")
        )
    )
    is_readable = col("colours").isNotNull()
    has_label = col("label").isNotNull()
    split_df = split_random(features, [key], among=is_readable & has_label).withColumn(
        "readable", is_readable
    )
    vectors = split_df.filter("readable").withColumn(
        "colours", array_to_vector("colours")
    )
    stages = numeric_stages(["colours"])
    estimator = logistic(50, c=10.0)
    model = fit_classifier(
        training_rows(vectors), "label", [key], stages, estimator, max_classes
    )

    unreadable = split_df.filter(~col("readable")).drop("colours")
    scored = (
        model.with_probabilities(vectors)
        .drop("colours")
        .unionByName(unreadable, allowMissingColumns=True)
    )
    top_k_labels = top_labels("probabilities", model.labels, k).cast("array<string>")
    predictions = scored.withColumn("top_labels", top_k_labels).withColumns(
        {
            "predicted_label": or_default(get("top_labels", 0), UNREADABLE_LABEL),
            "confidence": or_default(array_max("probabilities"), 0.0),
        }
    )
    result = predictions.select(
        key, "readable", "held_out", "predicted_label", "confidence", "top_labels"
    )
    return Study(
        result,
        {
            "held_out_scores": classification_metrics(
                held_out_rows(predictions), "label", "predicted_label"
            )
        },
        {"colours": model},
    )


def classify_with_network(
    images: DataFrame, load_network: NetworkLoader, labels: Sequence[str], k: int = 5
) -> DataFrame:
    """Classify images with a network that returns one logit per label. Unreadable images are labelled ``error``."""
    scored = images.withColumn(
        "_logits", from_network(load_network, "array<double>")
    ).drop("body")
    return rank_classes(scored, "_logits", labels, UNREADABLE_LABEL, k)

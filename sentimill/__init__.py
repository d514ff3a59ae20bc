"""sentimill: review-text analytics as Spark DataFrame and MLlib jobs.

The library turns raw food-review records into a cleaned, labelled review
table, normalises review text (tokens, stop words, English stems), ranks
the most frequent two-word phrases per sentiment class, and trains, tunes
and evaluates a TF-IDF logistic-regression sentiment classifier.

Layout:

* ``sentimill.functions`` -- ``Column -> Column`` building blocks (score
  parsing, tokenising, n-grams, phrase cleanup, stemming helper).
* ``sentimill.operators`` -- ``DataFrame -> DataFrame`` operators (review
  table, normalisation, phrase counts, features, evaluation, classifier,
  version history).
* ``sentimill.sources`` -- readers for the raw tables and the landed CSV
  review files.
* ``sentimill.streaming`` -- Structured Streaming versions of the ingest,
  counting, scoring and merge jobs.
* ``sentimill.plans`` -- end-to-end jobs, one per published table or
  report, each taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

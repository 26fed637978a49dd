"""Word-frequency analysis and extractive summaries of large text collections on Spark.

Count the words of a corpus, score every line by the counts of its tokens,
and keep the best lines unchanged, for a whole corpus or per group.

Main entry points:

* :func:`salience.operators.lines.split_lines` turns a text column into lines;
* :func:`salience.plans.summarize.summarize` counts, scores and keeps the N best;
* :func:`salience.plans.summarize.summarize_per_group` does it per group;
* :func:`salience.plans.summarize.summarize_with_counts` scores with a supplied
  count table, for example one read by
  :func:`salience.sources.count_files.read_word_counts`;
* :func:`salience.session.with_recommended` adds the session settings the
  jobs are designed for.
"""

"""skein: Spark jobs that turn raw text-line tables into parsed facts and per-file answers.

Subpackages:
  sources    -- reading raw line tables, numbering text files, writing result tables
  functions  -- column expressions (exact integer folds, text patterns)
  operators  -- keyed DataFrame -> DataFrame operators (text, intervals, ranking, graphs, series, grids)
  plans      -- the jobs for each line table, built from the operators
  streaming  -- incremental versions of the totals jobs on Structured Streaming
"""

__version__ = "0.1.0"

"""Product-quality analytics for a legal question-answering product, on Spark.

The library cleans raw answer events, feedback, users and workspaces, enriches
events without changing their grain, and computes weekly quality metrics,
workspace deterioration scores, period comparisons with confidence intervals,
data-quality checks, source profiles and table reconciliation. Every operator
is a DataFrame-to-DataFrame function so that Catalyst plans the whole job.
"""

__version__ = "0.1.0"

"""Machine learning models for lapses, no-shows, revenue, demand, recommendations, clustering and anomalies.

Predictive models are trained on rows dated before a cutoff. Rows on or after the cutoff are held
out from training and used only to evaluate the predictions.
"""

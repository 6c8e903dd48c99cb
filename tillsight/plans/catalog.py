"""Every named job of the library, for the command line and for tests."""

from __future__ import annotations

from tillsight.plans import data, explore, history, ingest, model, segmentation, validation
from tillsight.plans import reference_sql as sql

JOBS = {
    "clean_sales_lines": data.clean_sales_lines,
    "cancellation_lines": data.cancellation_lines,
    "customer_features": data.customer_features,
    "cleaning_counts": data.cleaning_counts,
    "data_quality_summary": data.data_quality_summary,
    "missing_profile": data.missing_profile,
    "line_mean_features": data.line_mean_features,
    "modelling_matrix": data.modelling_matrix,
    "validate_features": data.validate_features,
    "validate_lines": data.validate_lines,
    "validate_scoring_input": data.validate_scoring_input,
    "reconcile_customer_keys": data.reconcile_customer_keys,
    "describe_features": data.describe_features,
    "revenue_kpis": explore.revenue_kpis,
    "feature_histograms": explore.feature_histograms,
    "net_spend_histogram": explore.net_spend_histogram,
    "pearson_matrix": explore.pearson_matrix,
    "spearman_matrix": explore.spearman_matrix,
    "sample_customers": explore.sample_customers,
    "daily_revenue": explore.daily_revenue,
    "revenue_by_weekday": explore.revenue_by_weekday,
    "revenue_by_hour": explore.revenue_by_hour,
    "top_countries": explore.top_countries,
    "revenue_concentration": explore.revenue_concentration,
    "top_customer_share": explore.top_customer_share,
    "product_listing": explore.product_listing,
    "approx_feature_quantiles": explore.approx_feature_quantiles,
    "approx_price_cap": explore.approx_price_cap,
    "standardized_features": segmentation.standardized_features,
    "pca_loadings": segmentation.pca_loadings,
    "pca_variance": segmentation.pca_variance,
    "pca_scores": segmentation.pca_scores,
    "biplot_vectors": segmentation.biplot_vectors,
    "pc1_extremes": segmentation.pc1_extremes,
    "pc1_histogram": segmentation.pc1_histogram,
    "pc1_tail_quantiles": segmentation.pc1_tail_quantiles,
    "kmeans_segments": segmentation.kmeans_segments,
    "elbow_sweep": segmentation.elbow_sweep,
    "segment_label_map": segmentation.segment_label_map,
    "cluster_assignments": segmentation.cluster_assignments,
    "labelled_features": segmentation.labelled_features,
    "segment_centroids": segmentation.segment_centroids,
    "segment_sales_lines": segmentation.segment_sales_lines,
    "segment_daily_revenue": segmentation.segment_daily_revenue,
    "segment_headline": segmentation.segment_headline,
    "segment_profile": segmentation.segment_profile,
    "segment_top_products": segmentation.segment_top_products,
    "segment_boxplots": segmentation.segment_boxplots,
    "segment_signature": segmentation.segment_signature,
    "segment_country_mix": segmentation.segment_country_mix,
    "persona_summary": segmentation.persona_summary,
    "silhouette_widths": validation.silhouette_widths,
    "silhouette_by_k": validation.silhouette_by_k,
    "silhouette_sampled": validation.silhouette_sampled,
    "gap_statistic": validation.gap_statistic,
    "bootstrap_stability_kmeans": validation.bootstrap_stability_kmeans,
    "stability_bands": validation.stability_bands,
    "scale_sensitivity": validation.scale_sensitivity,
    "save_segmentation_model": model.save_segmentation_model,
    "fit_segmentation": model.fit_segmentation,
    "score_new_customers": model.score_new_customers,
    "scoring_agreement": model.scoring_agreement,
    "ingest_invoice_export": ingest.ingest_invoice_export,
    "export_quarantine": ingest.export_quarantine,
    "refresh_customer_features": ingest.refresh_customer_features,
    "merge_invoice_history": history.merge_invoice_history,
    "cohort_retention": history.cohort_retention,
    "reconcile_returns": history.reconcile_returns,
    "loess_trend": explore.loess_trend,
    "spike_days": explore.spike_days,
    "spike_invoices": explore.spike_invoices,
    "spike_products": explore.spike_products,
    "hierarchical_segments": validation.hierarchical_segments,
    "kmeans_ward_agreement": validation.kmeans_ward_agreement,
    "bootstrap_stability_ward": validation.bootstrap_stability_ward,
    "surrogate_tree": segmentation.surrogate_tree,
    "surrogate_tree_accuracy": segmentation.surrogate_tree_accuracy,
    "validate_segment_outputs": segmentation.validate_segment_outputs,
}

# Jobs whose result is fully determined by the input, with an independent SQL statement.
REFERENCE_SQL = {
    "clean_sales_lines": sql.CLEAN_SALES_LINES_SQL,
    "cancellation_lines": sql.CANCELLATION_LINES_SQL,
    "customer_features": sql.CUSTOMER_FEATURES_SQL,
    "cleaning_counts": sql.CLEANING_COUNTS_SQL,
    "data_quality_summary": sql.DATA_QUALITY_SUMMARY_SQL,
    "missing_profile": sql.MISSING_PROFILE_SQL,
    "line_mean_features": sql.LINE_MEAN_FEATURES_SQL,
    "modelling_matrix": sql.MODELLING_MATRIX_SQL,
    "validate_features": sql.VALIDATE_FEATURES_SQL,
    "validate_lines": sql.VALIDATE_LINES_SQL,
    "validate_scoring_input": sql.VALIDATE_SCORING_INPUT_SQL,
    "reconcile_customer_keys": sql.RECONCILE_CUSTOMER_KEYS_SQL,
    "describe_features": sql.DESCRIBE_FEATURES_SQL,
    "revenue_kpis": sql.REVENUE_KPIS_SQL,
    "feature_histograms": sql.FEATURE_HISTOGRAMS_SQL,
    "net_spend_histogram": sql.NET_SPEND_HISTOGRAM_SQL,
    "pearson_matrix": sql.PEARSON_MATRIX_SQL,
    "spearman_matrix": sql.SPEARMAN_MATRIX_SQL,
    "daily_revenue": sql.DAILY_REVENUE_SQL,
    "revenue_by_weekday": sql.REVENUE_BY_WEEKDAY_SQL,
    "revenue_by_hour": sql.REVENUE_BY_HOUR_SQL,
    "top_countries": sql.TOP_COUNTRIES_SQL,
    "revenue_concentration": sql.REVENUE_CONCENTRATION_SQL,
    "top_customer_share": sql.TOP_CUSTOMER_SHARE_SQL,
    "product_listing": sql.PRODUCT_LISTING_SQL,
    "export_quarantine": sql.EXPORT_QUARANTINE_SQL,
    "ingest_invoice_export": sql.INGEST_INVOICE_EXPORT_SQL,
    "refresh_customer_features": sql.REFRESH_CUSTOMER_FEATURES_SQL,
    "merge_invoice_history": sql.MERGE_INVOICE_HISTORY_SQL,
    "cohort_retention": sql.COHORT_RETENTION_SQL,
    "loess_trend": sql.LOESS_TREND_SQL,
    "spike_days": sql.SPIKE_DAYS_SQL,
    "spike_invoices": sql.SPIKE_INVOICES_SQL,
    "spike_products": sql.SPIKE_PRODUCTS_SQL,
}

"""Every job of the library by name: ``(spark, source_root) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import (
    approx,
    baskets,
    cube,
    customer_periods,
    customers,
    development,
    dimensions,
    facts,
    hr,
    identity,
    incremental,
    level_shifts,
    load,
    models,
    org,
    products,
    profile,
    quality,
    quotas,
    reports,
    sales,
    sequences,
    stays,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job by name."""
    modules = {
        dimensions: ["dim_employee", "dim_training", "dim_manager", "dim_department", "dim_job_role", "dim_sales",
                     "dim_date", "dim_product_sales", "dim_customer"],
        facts: ["fact_man_power", "fact_employee_performance", "fact_manager_sales", "fact_employee_training",
                "fact_internet_sales"],
        reports: ["report_employee_performance", "report_employee_training", "report_internet_sales",
                  "report_man_power", "report_manager_sales", "product_category_members",
                  "report_man_power_properties"],
        load: ["create_warehouse_schema", "build_warehouse", "warehouse_primary_key_check",
               "warehouse_foreign_key_check", "warehouse_string_width_check", "warehouse_load_history"],
        development: ["fact_training_attendance", "fact_performance_review", "training_participation",
                      "performance_review_summary", "reviewer_calibration", "rating_change_after_training",
                      "overdue_reviews", "reviewer_influence"],
        quality: ["ingest_sources", "source_key_check", "source_orphan_check"],
        hr: ["headcount_demographics", "age_band_headcount", "headcount_by_hire_year",
             "leave_balance_by_department", "employee_tenure_stats", "department_transfers",
             "headcount_month_end", "employee_department_scd2", "employee_turnover_by_year"],
        org: ["org_hierarchy_paths", "team_headcount_rollup", "team_sales_rollup"],
        identity: ["duplicate_person_candidates", "person_identity_clusters", "person_master",
                   "misspelt_person_candidates"],
        stays: ["colleague_overlap", "department_retention_curve"],
        quotas: ["quota_history_as_known"],
        customer_periods: ["customers_by_period"],
        sequences: ["purchase_sequences"],
        cube: ["internet_sales_cube"],
        profile: ["employee_profile"],
        level_shifts: ["sales_level_shifts"],
        sales: ["sales_by_territory_month", "running_sales_by_salesperson", "sales_yoy_growth",
                "salesperson_leaderboard", "salesperson_commission", "late_shipments",
                "order_total_reconciliation", "quota_attainment", "salesperson_annual_review",
                "month_close_restatement"],
        customers: ["customer_rfm", "customer_cohort_retention", "customer_order_gaps",
                    "customer_contact_completeness"],
        products: ["top_products_per_category", "product_margin_by_subcategory", "discount_impact",
                   "sales_pivot_category_year"],
        baskets: ["market_basket_pairs", "frequent_itemsets"],
        approx: ["approx_distinct_customers_by_product", "approx_order_value_quantiles", "approx_top_products",
                 "sample_orders_by_territory"],
        models: ["sales_forecast_monthly", "customer_segments", "product_recommendations"],
    }
    table = {name: getattr(module, name) for module, names in modules.items() for name in names}
    table["order_detail_quarantine"] = incremental.quarantine_order_lines
    return table

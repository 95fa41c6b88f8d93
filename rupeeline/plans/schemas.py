"""Declared column types of the landing tables and their staging renames.

Columns are listed in source order as ``name type`` pairs.  Staging keeps that
order, casts every column to the declared type and drops anything else.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared source columns and types of every landing table, in source order.
LANDING_COLUMNS = {
    "customers": """customer_id string, full_name string, gender string, date_of_birth date, pan_number string, aadhaar_last4 string, mobile_number string, email string, address_line1 string, address_line2 string, city string, state string, pin_code string, home_branch_ifsc string, bank_account_number string, bank_account_type string, persona string, employment_type string, employer_name string, customer_segment string, kyc_status string, lifecycle_status string, kyc_verified_date date, customer_since_date date, dormant_since_date date, monthly_income double, is_active boolean, created_at timestamp, updated_at timestamp""",
    "kyc_profiles": """customer_id string, address_proof_type string, income_proof_type string, video_kyc_agent_id string, risk_category string, pan_verified boolean, aadhaar_verified boolean, address_proof_verified boolean, income_proof_verified boolean, video_kyc_completed boolean, is_politically_exposed_person boolean, is_high_risk_customer boolean, video_kyc_date date, kyc_initiated_date date, kyc_completed_date date, kyc_expiry_date date, annual_income_declared double, created_at timestamp""",
    "credit_profiles": """customer_id string, cibil_score int, total_active_loans int, total_active_credit_cards int, hard_pull_count_last_30d int, hard_pull_count_last_60d int, hard_pull_count_last_90d int, months_since_last_default int, max_dpd_last_12m int, max_dpd_ever int, written_off_accounts int, settled_accounts int, is_new_to_credit boolean, cibil_last_updated date, total_outstanding_amount double, total_overdue_amount double, existing_emi_total double, foir_current double, created_at timestamp, updated_at timestamp""",
    "loan_applications": """application_id string, customer_id string, co_applicant_id string, loan_type string, product_code string, purpose string, application_channel string, status string, property_city string, property_type string, vehicle_category string, vehicle_make string, vehicle_model string, rejection_reason string, referral_code string, applied_amount double, declared_monthly_income double, existing_emi_obligations double, foir_at_application double, applied_tenure_months int, application_date date, application_timestamp timestamp, created_at timestamp, updated_at timestamp, is_new_vehicle boolean, processing_fee_waived boolean""",
    "bureau_pulls": """bureau_pull_id string, customer_id string, application_id string, pull_type string, bureau_name string, pull_timestamp timestamp, created_at timestamp, pull_date date, report_date date, cibil_score int, total_active_loans int, total_active_credit_cards int, hard_pull_count_last_30d int, hard_pull_count_last_60d int, hard_pull_count_last_90d int, months_since_last_default int, max_dpd_last_12m int, max_dpd_ever int, written_off_accounts int, settled_accounts int, is_new_to_credit boolean, total_outstanding_amount double, total_overdue_amount double""",
    "underwriting_decisions": """decision_id string, application_id string, customer_id string, decision string, rejection_reason_codes string, decision_model_version string, underwriter_id string, decision_timestamp timestamp, created_at timestamp, decision_date date, approved_amount double, interest_rate_annual double, emi_amount double, processing_fee double, processing_fee_gst double, loan_insurance_amount double, foir_after_approval double, ltv_ratio double, approved_tenure_months int, cibil_score_at_decision int""",
    "disbursements": """disbursement_id string, application_id string, loan_account_id string, customer_id string, disbursement_mode string, beneficiary_account string, beneficiary_ifsc string, utr_number string, nach_registration_status string, nach_bank_account string, disbursement_date date, emi_start_date date, loan_maturity_date date, nach_registration_date date, disbursement_timestamp timestamp, created_at timestamp, disbursed_amount double, first_emi_amount double""",
    "repayment_schedules": """schedule_id string, loan_account_id string, customer_id string, installment_number int, due_date date, paid_date date, opening_principal double, emi_amount double, principal_component double, interest_component double, closing_principal double, cumulative_principal_paid double, cumulative_interest_paid double, paid_amount double, is_paid boolean, created_at timestamp""",
    "repayment_events": """repayment_event_id string, loan_account_id string, schedule_id string, customer_id string, payment_mode string, payment_reference string, nach_return_reason string, loan_status_at_event string, installment_number int, days_late int, dpd_at_event int, consecutive_missed_at_event int, due_date date, payment_date date, amount_due double, amount_paid double, shortfall double, penalty_charged double, penal_interest_rate double, is_partial boolean, is_missed boolean, is_on_time boolean, within_grace_period boolean, nach_presented boolean, grace_period_used boolean, salary_credited_this_month boolean, created_at timestamp""",
    "nach_bounces": """bounce_id string, loan_account_id string, repayment_event_id string, customer_id string, return_reason string, return_code string, retry_outcome string, nach_debit_date date, return_date date, retry_date date, nach_debit_timestamp timestamp, created_at timestamp, amount_attempted double, bank_charges_applied double, gst_on_charges double, account_balance_at_debit double, shortfall_at_bounce double, customer_notified_sms boolean, customer_notified_email boolean, retry_attempted boolean, is_first_bounce boolean, is_severe_bounce boolean, consecutive_bounce_count int""",
    "transactions": """transaction_id string, customer_id string, account_id string, loan_account_id string, transaction_type string, transaction_mode string, currency string, merchant_id string, merchant_name string, merchant_category_code string, merchant_category string, merchant_city string, merchant_state string, channel string, device_id string, device_type string, customer_city_at_txn string, upi_vpa string, beneficiary_account string, beneficiary_ifsc string, beneficiary_name string, original_txn_id string, fraud_type string, fraud_scenario_id string, amount double, distance_from_home_km double, account_balance_before double, account_balance_after double, amount_vs_30d_avg_ratio double, time_since_last_txn_mins double, transaction_date date, value_date date, transaction_timestamp timestamp, created_at timestamp, is_reversal boolean, is_international boolean, is_new_device boolean, is_new_merchant_category boolean, is_night_transaction boolean, is_fraud boolean, velocity_1hr int, velocity_24hr int""",
    "loan_personal_detail": """loan_account_id string, purpose string, collateral_type string, insurance_opted boolean, insurance_premium double, prepayment_penalty_rate double, foreclosure_charges_pct double, lock_in_period_months int, created_at timestamp""",
    "loan_home_detail": """loan_account_id string, property_type string, property_address string, property_city string, property_state string, property_pin_code string, construction_stage string, builder_name string, co_applicant_relation string, base_rate_type string, property_value double, ltv_ratio double, co_applicant_income double, spread_over_base double, current_effective_rate double, insurance_premium double, expected_possession_date date, rate_reset_date date, is_rera_approved boolean, insurance_opted boolean, created_at timestamp""",
    "loan_auto_detail": """loan_account_id string, vehicle_category string, vehicle_make string, vehicle_model string, chassis_number string, engine_number string, registration_number string, dealer_code string, dealer_name string, dealer_city string, insurance_policy_number string, insurance_provider string, manufacturing_year int, is_new_vehicle boolean, hypothecation_noted_in_rc boolean, ex_showroom_price double, on_road_price double, down_payment_amount double, ltv_ratio double, current_market_value double, depreciation_rate_annual double, insurance_expiry_date date, created_at timestamp""",
    "credit_card_detail": """card_account_id string, customer_id string, card_type string, card_network string, card_number_masked string, card_status string, payment_behavior string, credit_limit double, available_credit double, current_outstanding double, current_cycle_balance double, next_cycle_balance double, last_statement_balance double, min_amount_due double, total_amount_due double, last_payment_amount double, utilization_ratio double, revolving_balance double, revolving_apr double, statement_day int, payment_due_day int, reward_points int, overlimit_count_lifetime int, last_statement_date date, last_payment_date date, card_issue_date date, card_expiry_date date, is_overlimit boolean, international_enabled boolean, contactless_enabled boolean, created_at timestamp, updated_at timestamp""",
    "cdc_loan_status": """cdc_event_id string, __change_type string, __source_table string, loan_account_id string, customer_id string, before_loan_status string, after_loan_status string, change_reason string, triggered_by string, file_batch_id string, __commit_timestamp timestamp, before_updated_at timestamp, after_updated_at timestamp, file_batch_timestamp timestamp, __sequence_number bigint, before_current_dpd int, before_consecutive_missed int, after_current_dpd int, after_consecutive_missed int, before_outstanding_total double, after_outstanding_total double, is_npa_trigger boolean, is_month_end_batch boolean""",
    "cdc_customer_updates": """cdc_event_id string, __change_type string, __source_table string, customer_id string, changed_fields string, before_employment_type string, before_employer_name string, before_city string, before_kyc_status string, before_customer_segment string, after_employment_type string, after_employer_name string, after_city string, after_kyc_status string, after_customer_segment string, change_reason string, triggered_by string, __commit_timestamp timestamp, file_batch_timestamp timestamp, __sequence_number bigint, before_monthly_income double, after_monthly_income double""",
}

# Change-capture metadata columns lose their double-underscore prefix in staging.
CDC_RENAMES = {
    "__change_type": "change_type",
    "__source_table": "source_table",
    "__commit_timestamp": "commit_timestamp",
    "__sequence_number": "sequence_number",
}

# The seven fraud signals supplied by the source system; staging suffixes them
# with ``_source`` so that recomputed signals can use the plain names.
SUPPLIED_FRAUD_SIGNALS = (
    "velocity_1hr", "velocity_24hr", "amount_vs_30d_avg_ratio", "time_since_last_txn_mins",
    "is_new_device", "is_new_merchant_category", "is_night_transaction",
)

STAGING_RENAMES = {
    "transactions": {name: f"{name}_source" for name in SUPPLIED_FRAUD_SIGNALS},
    "cdc_loan_status": CDC_RENAMES,
    "cdc_customer_updates": CDC_RENAMES,
}


def columns(table: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a landing table in source order."""
    pairs = []
    for item in LANDING_COLUMNS[table].split(","):
        name, dtype = item.strip().split()
        pairs.append((name, dtype))
    return pairs


def landing_schema(table: str) -> StructType:
    return StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns(table)))


def staged_schema(table: str) -> StructType:
    renames = STAGING_RENAMES.get(table, {})
    return StructType.fromDDL(", ".join(f"`{renames.get(n, n)}` {t}" for n, t in columns(table)))

-- Joins the feature families to listed_applicants.
SELECT dataset,
       sk_id_curr,
       target,
       text_values,
       bigint_values,
       dec_values,
       [
           credit_income_ratio, annuity_income_ratio, credit_annuity_ratio, age_years, employment_age_ratio,
           ext_source_mean, bureau_debt_ratio, report_past_due_share, prev_approval_rate, prev_refusal_rate,
           prev_granted_ratio, pos_past_due_share, inst_late_share, inst_underpaid_share, inst_unpaid_share,
           inst_mean_days_late, inst_paid_ratio, card_utilization, card_peak_utilization, card_latest_utilization
       ] AS double_features,
       [
           coalesce(bureau_n_credits, 0), coalesce(bureau_n_active, 0), bureau_max_overdue, bureau_last_opened,
           coalesce(report_n_credits, 0), coalesce(report_n_months, 0), coalesce(report_n_past_due, 0),
           report_max_past_due, coalesce(prev_n_applications, 0), coalesce(pos_n_loans, 0),
           coalesce(pos_n_months, 0), pos_max_past_due, pos_installments_left, coalesce(inst_n_due, 0),
           inst_max_days_late, coalesce(card_n_months, 0), coalesce(card_n_over_limit, 0)
       ] AS bigint_features,
       bureau_total_credit,
       bureau_total_debt,
       prev_latest_status
FROM listed_applicants
JOIN ($application_features) USING (dataset, sk_id_curr)
LEFT JOIN ($bureau_features) USING (sk_id_curr)
LEFT JOIN ($bureau_balance_features) USING (sk_id_curr)
LEFT JOIN ($previous_loan_features) USING (sk_id_curr)
LEFT JOIN ($pos_cash_features) USING (sk_id_curr)
LEFT JOIN ($installment_features) USING (sk_id_curr)
LEFT JOIN ($utilization_features) USING (sk_id_curr)

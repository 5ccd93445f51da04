"""Declared schemas of the raw input tables.

Inputs are read with these schemas rather than inferred ones, so a column that
changes type upstream fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "ts": T.TimestampNTZType(),
    "money": T.DecimalType(18, 2),
    "pct": T.DecimalType(9, 4),
    "strings": T.ArrayType(T.StringType()),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split(":")
        fields.append(T.StructField(name.strip(), _TYPES[kind.strip()], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "booking_lines": _schema(
        "booking_line_id:bigint, order_number:string, order_line_number:int, order_type:string, po_number:string,"
        " transaction_ts:ts, booked_ts:ts, shipped_ts:ts, quote_number:string, opportunity_number:string,"
        " product_number:string, product_family:string, product_line:string, product_category:string,"
        " product_type:string, drives:int, controllers:int, rep_key:bigint, territory_key:bigint,"
        " sales_channel:string, corporate_flag:string, sales_geo:string, currency_code:string,"
        " distributor_company_id:bigint, distributor_name:string, distributor_parent_name:string,"
        " sold_to_company_id:bigint, sold_to_name:string, sold_to_parent_name:string,"
        " opp_distributor_name:string, opp_reseller_name:string, end_customer_name:string,"
        " ship_to_line1:string, ship_to_line2:string, ship_to_line3:string, ship_to_line4:string,"
        " ship_to_city:string, ship_to_postcode:string, ship_to_country:string, protection_class:int,"
        " agreement_code:string, full_discount_reason:string, list_amount:money, discount_amount:money,"
        " standard_cost:money, burdened_cost:money, sale_amount_usd:money, sale_amount_local:money,"
        " sale_amount_constant:money, quantity:bigint, system_quantity:bigint, extract_ts:ts"),
    "invoice_lines": _schema(
        "invoice_line_id:bigint, invoice_number:string, order_number:string, invoice_ts:ts, transaction_ts:ts,"
        " revenue_ts:ts, source_name:string, product_number:string, product_family:string, rep_key:bigint,"
        " distributor_name:string, distributor_parent_name:string, sold_to_name:string,"
        " sold_to_parent_name:string, ship_to_country:string, protection_class:int, corporate_flag:string,"
        " currency_code:string, list_amount:money, standard_cost:money, burdened_cost:money,"
        " billed_amount_usd:money, billed_amount_local:money, invoiced_quantity:bigint, extract_ts:ts"),
    "partner_master": _schema(
        "partner_id:bigint, partner_name:string, company_master_id:bigint, address_line1:string,"
        " address_line2:string, address_line3:string, city:string, state:string, zip:string, country:string,"
        " partner_level:string, home_geo:string, parent_name:string, partner_type:string,"
        " primary_business_right:string, business_right_status:string, primary_cdm:string,"
        " primary_purchasing_channel:string, alternate_name:string, selling_territories:strings"),
    "partner_programs": _schema(
        "partner_id:bigint, program_name:string, program_status:string, program_business_right:string,"
        " market_type:string, install_base_tier:string, discount_level:string, program_start_ts:ts,"
        " program_end_ts:ts"),
    "partner_channels": _schema(
        "partner_id:bigint, primary_channel_answer:string, partner_tier:string, tier1_channel:string,"
        " tier2_channel:string, channel_start_ts:ts, channel_end_ts:ts"),
    "partner_rights": _schema(
        "partner_id:bigint, primary_model_answer:string, business_right:string, partner_level:string,"
        " business_right_status:string, right_start_ts:ts, right_end_ts:ts, level_start_ts:ts, level_end_ts:ts"),
    "fund_requests": _schema(
        "budget:string, budget_type:string, currency:string, objective:string, vertical:string,"
        " partner_geo:string, partner_area:string, partner_region:string, partner_country:string,"
        " partner_level:string, partner_name:string, sold_to_partner:string, business_model:string,"
        " activity_name:string, activity_type:string, activity_country:string, request_number:string,"
        " activity_area:string, activity_region:string, activity_state:string, fiscal_quarter_label:string,"
        " city:string, request_status:string, activity_description:string, submitted_date:string,"
        " approved_date:string, activity_start_date:string, activity_end_date:string, claim_due_date:string,"
        " cancelled_date:string, requested_amount:string, approved_amount:string, paid_amount:string,"
        " fx_rate:string"),
    "fund_claims": _schema(
        "budget:string, budget_type:string, currency:string, objective:string, vertical:string,"
        " partner_geo:string, partner_area:string, partner_region:string, partner_country:string,"
        " partner_level:string, partner_name:string, sold_to_partner:string, business_model:string,"
        " activity_name:string, activity_type:string, activity_country:string, claim_number:string,"
        " request_number:string, payment_reference:string, summary_invoice:string,"
        " fiscal_quarter_label:string, claim_submitted_ts:ts, claim_approved_ts:ts, payment_ts:ts,"
        " claimed_amount:money, approved_amount:money, paid_amount:money, approved_less_paid:money,"
        " awaiting_payment:money"),
    "rep_history": _schema(
        "rep_key:bigint, rep_number:string, rep_name:string, employee_id:string, login:string,"
        " organization:string, territory_key:bigint, rep_level:string, rep_type:string, status:string,"
        " pay_plan:string, start_ts:ts, end_ts:ts, current_flag:string"),
    "territories": _schema(
        "territory_key:bigint, geography:string, multi_area:string, area:string, multi_region:string,"
        " region:string, district:string, team:string"),
    "rep_goals": _schema(
        "fiscal_quarter:string, rep_name:string, rep_number:string, goal_amount:money, booking_amount:money,"
        " entry_ts:ts"),
    "installed_systems": _schema(
        "object_key:bigint, serial_number:string, order_number:string, os_version:string, install_ts:ts,"
        " shipped_ts:ts, object_status:string, support_status:string, site_name:string,"
        " site_parent_name:string, owner_name:string, owner_parent_name:string, alert_count:int"),
    "quote_approvals": _schema(
        "quote_number:string, quote_version:int, detail_line:int, created_ts:ts, approved_ts:ts,"
        " version_status:string, auto_approved_flag:string, approver_name:string, approver_role:string,"
        " full_discount_reason:string, reason_text:string, rep_key:bigint, sale_amount:money,"
        " quantity:bigint, discount_percent:pct, used_flag:string, booked_flag:string, copied_flag:string,"
        " exception_flag:string"),
    "partner_sheets": _schema(
        "sheet_ts:ts, partner_id:bigint, partner_name:string, country:string, partner_level:string,"
        " business_right_status:string, primary_cdm:string"),
    "stored_bookings": _schema(
        "booking_line_id:bigint, order_number:string, transaction_ts:ts, product_family:string, rep_key:bigint,"
        " sale_amount_usd:money, quantity:bigint, batch_number:bigint"),
}

"""Schemas for all input tables. Timestamps have no time zone and are interpreted as UTC.

In the log tables (``site_events``, ``vote_attempts`` and the three request tables), the first column is a
sequence number in arrival order. Rows may arrive late and may be redelivered as exact duplicates.
"""

SCHEMAS = {
    "subscribers": """
        line_no bigint, customer_id string, gender string, senior_citizen int, partner string,
        dependents string, tenure int, internet_service string, online_security string,
        online_backup string, device_protection string, tech_support string, contract string,
        paperless_billing string, payment_method string, monthly_charges double, total_charges string,
        churn string""",
    "customer": "c_custkey bigint, c_mktsegment string",
    "orders": "o_custkey bigint, o_orderdate timestamp_ntz",
    "passengers": """
        passenger_id bigint, survived int, pclass int, full_name string, sex string, age double,
        sib_sp int, parch int, ticket string, fare double, cabin string, embarked string""",
    "funnel_days": """
        campaign_id bigint, report_date date, channel string, visitors bigint, registrations bigint,
        trials bigint, payments bigint, renewals bigint, ad_spend double""",
    "site_events": """
        event_id bigint, visitor_id bigint, occurred_at timestamp_ntz, event_kind string,
        campaign_id bigint, item string, selected int,
        params struct<reversibility: string, duration: string, reach: string>, outcome double""",
    "savings_accounts": """
        account_id bigint, segment string, principal double, annual_rate double, term_years int,
        annual_contribution double, frequency int, monthly_deposit double""",
    "books": """
        book_id string, pos bigint, title string, author string, description string, cover_url string,
        aliases array<string>, item_type string, lang string, modules array<string>,
        tags array<string>""",
    "book_requests": """
        request_id bigint, request_kind string, requested_at timestamp_ntz, book_id string, title string,
        author string, description string, cover_url string""",
    "members": """
        member_id bigint, username string, email string, member_role string, password_hash string,
        recovery_question string, recovery_hash string, recovery_salt string,
        created_at timestamp_ntz""",
    "member_requests": """
        request_id bigint, request_kind string, requested_at timestamp_ntz, login_name string,
        email string, code_ok boolean""",
    "link_requests": """
        request_id bigint, request_kind string, requested_at timestamp_ntz, email string,
        token_hash string, token string, password_length int""",
    "vote_attempts": """
        attempt_id bigint, round_no int, member_id bigint, book_id string, voted_at timestamp_ntz""",
    "fetched_responses": """
        response_id bigint, response_kind string, url string, query_title string, query_author string,
        fetched_at timestamp_ntz, http_status int, content_type string, byte_size bigint,
        payload string""",
    "stored_files": """
        file_id bigint, site_id bigint, file_kind string, saved_at timestamp_ntz, payload string""",
    "pages": "page_id bigint, url string, html string",
}

# CSV headers that differ from their column name by more than case and punctuation.
CSV_HEADERS = {"passengers": {"full_name": "Name"}}

# Columns that a CSV export may omit.
OPTIONAL_CSV_COLUMNS = {
    "funnel_days": ("campaign_id", "report_date", "channel", "ad_spend")
}

# Columns that are populated with the row number in the export when missing from the CSV file.
CSV_LINE_NUMBER_COLUMNS = {"subscribers": "line_no"}

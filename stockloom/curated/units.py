"""Combined view of company and location master data."""


def build_org_units_sql(company_table: str, location_table: str) -> str:
    """Build SQL that unions the two named tables, with each unit's kind and surrogate key."""
    return f"""
        SELECT 'company' AS unit_kind, company_key AS unit_key, company, '' AS location_code,
            * EXCEPT (company_key, company)
        FROM {company_table}
        UNION ALL
        SELECT 'location', * FROM {location_table}"""

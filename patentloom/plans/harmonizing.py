"""Resolve company ids and name variants into firms, and rank the firms by patent count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from patentloom.operators.firms import firm_totals, group_into_firms
from patentloom.operators.joins import skew_join
from patentloom.plans.outputs import save_csv, save_table
from patentloom.scratch import materialize


def harmonize_companies(
    companies: DataFrame, patent_owners: DataFrame, output_dir: str
) -> DataFrame:
    """Group ``company_id, name`` rows into firms and rank them using ``patent_id, company_id``.

    Overwrites ``company_firms.parquet`` (company id to firm id mapping) and ``firm_ranking.csv``
    (descending patent count). Returns each company id with its firm's id, name and patent count.
    """
    firm_mapping = save_table(group_into_firms(companies), output_dir, "company_firms")
    firms = materialize(firm_totals(firm_mapping, companies, patent_owners))
    save_csv(firms.orderBy(desc("firm_patents"), "firm_id"), output_dir, "firm_ranking")
    return skew_join(firm_mapping, firms, "firm_id").select(
        "company_id", *firms.columns
    )

"""Export envelopes, corrupt files, JDBC, catalog and risk laws."""

import datetime as dt
from caixaforte.sources import catalog


def test_create_layers_is_repeatable(spark, tmp_path):
    names = catalog.create_layers(spark, str(tmp_path), "t_")
    again = catalog.create_layers(spark, str(tmp_path), "t_")
    assert names == again and len(names) == 25
    d = catalog.data_dictionary(spark, "t_")
    assert d.filter("tabela = 'dim_tempo' and coluna = 'eh_feriado'").count() == 1

"""Names fixed by the data publisher and report consumers, defined independently of the library."""

MISSING_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}

MONTH_NAMES = (
    """Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre
    Diciembre""".split()
)

# Header aliases per report variable, by priority. All but `EXACT_ROLES` also match as prefixes.
ROLE_HEADERS = {
    "age": "p03 edad",
    "sex": "p02 sexo",
    "status": "condact condact3",
    "weight": "fexp peso factor_expansion peso_2020",
    "income": "ingrl",
    "size": "p47a",
    "registry": "p49",
    "job": "p42",
    "city": "ciudad ciuc",
    "attendance": "p07 asiste",
    "hours": "horas p24",
    "industry": "rama1 ramacciu",
    "sector": "secemp",
}
EXACT_ROLES = {"attendance", "hours", "industry", "sector"}

CITY_REPORT_HEADER = (
    "Año,Periodo,Mes,Ciudad,TPG (%),TPB (%),TD (%),Empleo Total (%),Formal (%),Informal (%),"
    "Adecuado (%),Subempleo (%),No Remun. (%),Otro No Pleno (%),Brecha Adecuado H-M (%),"
    "Brecha Salarial H-M (%),NiNi (%),Desempleo Juvenil (%),Trabajo Infantil (%),"
    "Manufactura / Empleo (%)"
)
CITY_REPORT_COLUMNS = (
    """anio periodo mes ciudad tpg tpb td empleo_total formal informal adecuado
    subempleo no_remunerado otro_no_pleno brecha_adecuado_hm brecha_salarial_hm nini
    desempleo_juvenil trabajo_infantil manufactura_empleo""".split()
)
DISPLAY_HEADERS = dict(
    zip(CITY_REPORT_COLUMNS, CITY_REPORT_HEADER.split(","), strict=True)
)

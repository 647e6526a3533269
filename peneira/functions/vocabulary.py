"""Built-in replacement lists, as (search, replacement) pairs.

Order matters, because each pair is applied to the output of the previous one. Loaded tables depend on these exact
lists, including their quirks; the ``course_rule_usage`` and ``undo_misdecoding`` reports show where those cause errors.
"""

# Mojibake repairs for Portuguese letters in UTF-8 text decoded as Windows-1252, and sometimes also lowercased.
ENCODING_REPAIRS = (
    ("Ã§", "ç"),
    ("Ã©", "é"),
    ("Ã¢", "â"),
    ("Ã³", "ó"),
    ("Ã£", "ã"),
    ("Ã", "í"),
    ("Ã¡", "á"),
    ("Ãª", "ê"),
    ("Ã\N{SOFT HYPHEN}", "í"),
    ("íº", "ú"),
    ("ã³", "ó"),
    ("ã©", "é"),
    ("ã§", "ç"),
    ("ã£", "ã"),
    ("ã±", "ñ"),
    ("ã´", "ô"),
    ("ãš", "Ú"),
    ("ãœ", "ü"),
    ("íª", "ê"),
    ("í´", "ô"),
    ("í¡", "á"),
    ("íµ", "õ"),
)

# Typos, missing accents and job titles in lowercased course names, mapped to their canonical terms.
COURSE_TERMS = (
    ("adimnistração", "administração"),
    ("admiração", "administração"),
    ("admiistração", "administração"),
    ("admininstração", "administração"),
    ("adminisração ", "administração"),
    ("administracao", "administração"),
    ("administracso", "administração"),
    ("administrador", "administração"),
    ("administrativo", "administração"),
    ("adminitstração", "administração"),
    ("adminsitração", "administração"),
    ("adminstração", "administração"),
    ("admistração", "administração"),
    ("admnistração", "administração"),
    ("advocacia", "direito"),
    ("advogado", "direito"),
    ("analise", "análise"),
    ("desnvolvimento", "desenvolvimento"),
    ("analises", "análise"),
    ("analista", "análise"),
    ("arquitetura", "arquitetura e urbanismo"),
    ("assistente", "assistência"),
    ("bacharéu", "bacharel"),
    ("baichareu ", "bacharel"),
    ("biomédica", "biomedicina"),
    ("biomedico", "biomedicina"),
    ("c. contabeis", "ciências contábeis"),
    ("ciência contábeis", "ciências contábeis"),
    ("ciência contábil", "ciências contábeis"),
    ("ciências computação", "ciências da computação"),
    ("ciencias", "ciências"),
    ("ciências contábil", "ciências contábeis"),
    ("contabeis", "ciências contábeis"),
    ("contábeis", "ciências contábeis"),
    ("contabilidade", "ciências contábeis"),
    ("designer", "design"),
    ("dreito", "direito"),
    ("ed. fisica", "educação física"),
    ("fisica", "física"),
    ("eletronica", "eletrônica"),
    ("eletrotecnica", "eletrotécnica"),
    ("logistica", "logística"),
    ("enfenharia", "engenharia"),
    ("enfermeira", "enfermagem"),
    ("enfermeiro", "enfermagem"),
    ("eléctrica", "elétrica"),
    ("eletrica", "elétrica"),
    ("mec^nica", "mecânica"),
    ("mecanica", "mecânica"),
    ("quimica", "química"),
    ("telecom", "telecomunicações"),
    ("engenhariamecânica", "engenharia mecânica"),
    ("engenharias", "engenharia"),
    ("engenheira", "engenharia"),
    ("engenheiro", "engenharia"),
    ("engenheria", "engenharia"),
    ("engenhria", "engenharia"),
    ("enhenharia", "engenharia"),
    ("eonomia", "economia"),
    ("estatistica", "estatística"),
    ("farmacêutico", "farmácia"),
    ("farmacia", "farmácia"),
    ("fisioterapeuta", "fisioterapia"),
    ("gestao", "gestão"),
    ("financeiro", "financeira"),
    ("hopitalar", "hospitalar"),
    ("juridica", "jurídica"),
    ("negocios", "negócios"),
    ("industria", "indústria"),
    ("publica", "pública"),
    ("historia", "história"),
    ("pdicopedagogia", "pedagogia"),
    ("histório", "história"),
    ("informatica", "informática"),
    ("licenciatrua", "licenciatura"),
    ("maeketing", "marketing"),
    ("markting", "marketing"),
    ("matematica", "matemática"),
    ("musica", "música"),
    ("odonto", "odontologia"),
    ("paicologia", "psicologia"),
    ("pedagogiq", "pedagogia"),
    ("pedagogo", "pedagogia"),
    ("pegagogia", "pedagogia"),
    ("processa", "processamento"),
    ("processo", "processos"),
    ("psicóloga", "psicologia"),
    ("redes computador", "redes de computadores"),
    ("internacinais", "internacionais"),
    ("sistema", "sistemas"),
    ("sistemas da informação", "sistemas de informação"),
    ("informacao", "informação"),
    ("infirmacao", "informação"),
    ("químico", "química"),
    ("computador", "computadores"),
    ("turiemo", "turismo"),
    ("turismóloga", "turismo"),
    ("turismólogo", "turismo"),
)

# Abbreviations in course names, expanded after the terms above.
COURSE_ABBREVIATIONS = (
    ("adm", "administração"),
    ("adm.", "administração"),
    ("administ", "administração"),
    ("ads", "análise e desenvolvimento de sistemas"),
    ("cce", "ciências contábeis e econômicas"),
    ("ed", "educação"),
    ("tic", "tecnologia da informação e comunicação"),
    ("biom", "biomedicina"),
    ("des", "design"),
    ("eng", "engenharia"),
    ("fisiot", "fisioterapia"),
    ("mat", "matemática"),
    ("rede", "redes"),
    ("mkt", "marketing"),
    ("rh", "recursos humanos"),
    ("ti", "tecnologia da informação"),
)

COURSE_RULES = COURSE_TERMS + COURSE_ABBREVIATIONS

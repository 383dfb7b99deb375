"""Labelled sentences that the personal-data tagger learns from.

All of them, and every name, number and address in them, are made up for training. ``{kind:text}`` marks a
span; sentences without a mark show numbers and names that are no personal data.
"""

EXAMPLES = """
You can write to {written_email:anna dot berg at example dot org} any time.
Contact: {written_email:tom.weller (at) example.com} for tickets
mail me {written_email:j_smith [at] example [dot] net}, thanks
Reach us under {written_email:info(at)example.org} or by post.
Send it to {written_email:maria AT example DOT com} before Friday
My address is {written_email:kevin99 at example dot co dot uk}.
Schreib an {written_email:lena.vogt (at) example.de} bitte
Kontakt: {written_email:buero [at] example [punkt] de}
Meine Adresse lautet {written_email:paul punkt kern at example punkt de}.
Écrivez à {written_email:julie.morel (at) example.fr} pour réserver.
Contactez {written_email:paul [arobase] example [point] fr} demain
Escribe a {written_email:carlos (arroba) example.es} si quieres
Mi correo es {written_email:lucia punto vega arroba example punto es}.
email {written_email:support (at) example (dot) com} now
Call me at {local_phone:(555) 010-4477} after six.
Phone: {local_phone:555-010-9921}
Tel. {local_phone:(415) 555-0132} or come by
You can reach him on {local_phone:020 7946 0018} tomorrow.
my number is {local_phone:07700 900461}, text me
Fax {local_phone:555.010.7734} and phone {local_phone:555.010.7735}
Cell {local_phone:5550104821}
Ring the office: {local_phone:01632 960 112}.
Ruf mich an: {local_phone:030 1234567}
Telefon {local_phone:0171/5550199} oder Fax {local_phone:089/555012}
Tel.: {local_phone:0221 55 50 12-0}
Meine Nummer ist {local_phone:0151 55501234}.
Handy {local_phone:(0160) 5550177}
Appelez le {local_phone:01 99 00 12 34} avant midi.
Tél : {local_phone:06.39.98.01.77}
Mon numéro est le {local_phone:07 00 55 01 23}
Llámame al {local_phone:612 555 014} mañana.
Teléfono: {local_phone:91 555 01 88}
Mi móvil es {local_phone:655-501-233}
Please pay to {iban:DE44 5001 0517 5407 3249 31} by May.
IBAN: {iban:GB29NWBK60161331926819}
Account {iban:FR14 2004 1010 0505 0001 3M02 606}, thanks
Überweisen Sie an {iban:DE89370400440532013000}.
IBAN {iban:AT61 1904 3002 3457 3201}
Virement sur {iban:FR7630006000011234567890189}
Mi cuenta es {iban:ES91 2100 0418 4502 0005 1332}.
IBAN: {iban:NL91 ABNA 0417 1643 00}
transfer it to {iban:ES7921000813610123456789} today
Konto {iban:CH93 0076 2011 6238 5295 7}
Her social security number is {national_id:078-05-1120}.
SSN {national_id:219-09-9999}
SSN: {national_id:457-55-5462}, filed in March
social security no. {national_id:123-45-6789}
National insurance number {national_id:QQ 12 34 56 C}
NI number: {national_id:AB123456C}
Mi DNI es {national_id:12345678Z}.
DNI {national_id:87654321-X}
Numéro de sécurité sociale {national_id:1 85 05 78 006 084 36}
Sécurité sociale : {national_id:2 69 05 49 588 157 80}
Steuer-ID {national_id:86 095 742 719}
Steuernummer: {national_id:47 036 892 816}
He was born on {birth_date:12 March 1984} in Leeds.
Date of birth: {birth_date:04/07/1991}
DOB {birth_date:1979-11-30}
born {birth_date:March 3, 1962}, two children
Her birthday is {birth_date:23.08.1970}.
Geboren am {birth_date:17.05.1988} in Ulm
Geburtsdatum: {birth_date:01.12.1965}
geb. {birth_date:9. April 1977}
Né le {birth_date:14 juillet 1958} à Lyon.
Date de naissance : {birth_date:22/10/1993}
née le {birth_date:03.02.1986}
Nacida el {birth_date:8 de mayo de 1990} en Vigo.
Fecha de nacimiento: {birth_date:15/09/1974}
nacido el {birth_date:27-01-1981}
The meeting is on 12 March 2021 at noon.
Published 2019-11-30, updated 2020-01-02.
Version 4.1.2 was released on 04/07/2018.
See pages 123-145 and 201-219.
It cost 1,250,000 dollars in 2007 and 1,310,500 in 2008.
Order 5550104821 has been shipped.
The score was 21-14, 17-21, 21-19.
Between 1914 and 1918 about 9 million people died.
Open from 9:00 to 17:30, on Sundays 10:00 to 14:00.
He was at home at noon, she at work.
We met at the station and had tea at Example Street.
Look at it. Then look at me.
The point is that 3 dot 5 is not a number.
Am 17.05.2019 war die Sitzung in Bonn.
Das Haus hat 4 Zimmer, 120 qm und kostet 450.000 Euro.
Punkt 8 Uhr geht es los.
Le 14 juillet 2020, la ville compte 12 500 habitants.
Le point de vue est beau à 1 200 m.
El 8 de mayo de 2015 hubo 3 200 visitantes.
En este punto hay 45 casas y 3 calles.
commit 4f2a9be81c03 fixes issue 1881
sha 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b
token = "e36f61096dd9d67e69e798206f297466b1ec7d01"
password=b7db7aa4a5fcc78305 user=guest
key AKIA62HKU6VBL3CD4EF is not a person
My real address is anna.berg@example.org and no other.
Call +1 (555) 010-4477 or +49 30 1234567 now.
Pay with 4111 1111 1111 1111 or 5500005555555559.
The server 192.0.2.17 answers, 198.51.100.4 does not.
Room 12, floor 3, building 7.
ISBN 978-3-16-148410-0 and ISSN 2049-3630
The list: 1, 2, 3, 5, 8, 13, 21, 34, 55.
1. First item 2. Second item 3. Third item
Section 12.4.1 (a) applies; see also 12.5.
It rose by 12.5 % to 4,310.77 points on 3 June.
x = 3.14159 and y = 2.71828
Part number 4471-220-18 fits model 220.
Thion of erand the, stio in. Ond heread tion was erth.
Erand stion (thion) ofer, "thand" ith. 12 erst 407 ond.
Die Stadt liegt an der Elbe. Sie ist alt.
La maison est grande et le jardin est petit.
La casa es grande y el jardín es pequeño.
Éon lea quer. Thée ion la ré, que oiseau.
PERMISSION IS HEREBY GRANTED, FREE OF CHARGE, TO ANY PERSON.
Copyright (c) 2011-2019 The Authors. All rights reserved.
Train 1044 leaves at 18:05 from platform 4.
The batch has 16 rows of 4096 tokens, 65536 in all.
https://example.org/a/2021/04/07/index.html?id=5550104
Call us: {local_phone:(555) 010-2290}
or phone {local_phone:(555) 010-6618} before ten
His telephone number is {local_phone:555-010-3345}.
Her phone number: {local_phone:0117 496 0955}
Call {local_phone:555-0147} for a table.
Meine Telefonnummer lautet {local_phone:040 5550188}.
Rufnummer {local_phone:0711 555019}
Die Telefonnummer ist {local_phone:0341 5550176}
Mon téléphone : {local_phone:06 55 01 44 90}
Numéro de téléphone {local_phone:04 99 55 01 23}
Mi número de teléfono es {local_phone:634 555 017}
Tel: {local_phone:(0114) 496 0312}
write to {written_email:sara dot blum at example dot com}
Please mail {written_email:office at example dot org}
or ask {written_email:ben.cole at example.net}
Mail: {written_email:k.frank (at) example.org}
E-Mail {written_email:hans punkt maier at example punkt de}
courriel {written_email:anne.petit (arobase) example.fr}
correo: {written_email:ana.ruiz arroba example.es}
pay into {iban:DE75 5121 0800 1245 1261 99} please
IBAN {iban:FR76 3000 1007 9412 3456 7890 185}
my account is {iban:GB33 BUKB 2020 1555 5555 55}
Kontonummer {iban:DE02120300000000202051}
IBAN: {iban:IT60 X054 2811 1010 0000 0123 456}
cuenta {iban:ES9121000418450200051332}
social security number: {national_id:001-01-0001}
his SSN is {national_id:987-65-4329}
SSN {national_id:000-12-3456} on file
DNI: {national_id:11223344B}
mi DNI {national_id:55667788Q}
national insurance {national_id:ZZ 98 76 54 A}
sécurité sociale {national_id:1 92 11 75 120 033 21}
Steueridentifikationsnummer {national_id:65 929 970 489}
She was born on {birth_date:7 June 1955}.
born on {birth_date:21 October 2001} in York
born {birth_date:July 19, 1948}
date of birth {birth_date:1988-02-14}
DOB: {birth_date:02/28/1976}
Er wurde am {birth_date:3. Mai 1971} geboren.
Ich bin am {birth_date:12. August 1999} geboren
Geburtstag: {birth_date:30.09.1983}
Il est né le {birth_date:2 mars 1999}.
Elle est née le {birth_date:19 novembre 1967} à Nice
Nació el {birth_date:11 de enero de 1985}.
Fecha de nacimiento {birth_date:05/06/1996}
On 3 May 2011 there were 4500 people at the fair.
The law of 21 October 2001 was changed on 7 June 2005.
Am 3. Mai 2015 kamen 1200 Leute.
Le 2 mars 2012, 35 000 lecteurs ont voté.
"""
